"""Engagement and content-mix aggregates per account.

Every aggregate is a `groupBy(account)` with partial (map-side) aggregation,
so a very large account is reduced on the map side before the shuffle.
Rounded figures use `round_half_even` on the aggregated values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import round_half_even
from feedlens.operators.current import CURRENT_POSTS_SQL, feed_order
from feedlens.operators.ranking import top_k

# Audience assumed when an account's follower count is unknown or not positive.
DEFAULT_FOLLOWERS = 10000
TOP_POSTS = 5
LEADERBOARD_POSTS = 10


def engagement_summary(cur: DataFrame) -> DataFrame:
    return cur.groupBy("account").agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.coalesce(F.sum("likesCount"), F.lit(0).cast("long")).alias("total_likes"),
        F.coalesce(F.sum("commentsCount"), F.lit(0).cast("long")).alias("total_comments"),
        round_half_even(F.avg("likesCount")).alias("avg_likes"),
        round_half_even(F.avg("commentsCount")).alias("avg_comments"),
        round_half_even(F.avg("engagement")).alias("avg_engagement"),
    )


def engagement_rate(cur: DataFrame, accounts: DataFrame, default_followers: int = DEFAULT_FOLLOWERS) -> DataFrame:
    """Rounded mean engagement as a percentage of the audience. The rate is
    computed from the already rounded mean; unknown audiences use the default."""
    means = cur.groupBy("account").agg(round_half_even(F.avg("engagement")).alias("avg_engagement"))
    audience = accounts.select(F.col("username").alias("account"), "followers")
    followers_used = F.when(F.col("followers") > 0, F.col("followers")).otherwise(F.lit(default_followers).cast("long"))
    return (
        means.join(audience, on="account", how="left")
        .withColumn("followers_used", followers_used)
        .select(
            "account",
            "avg_engagement",
            "followers_used",
            round_half_even(F.col("avg_engagement") / F.col("followers_used") * 100).alias("engagement_rate"),
        )
    )


def content_type_mix(cur: DataFrame) -> DataFrame:
    """Posts per type and their share (1 decimal) of all the account's posts,
    posts without a type included in the total."""
    per_type = cur.groupBy("account", "type").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("account"))
    return (
        per_type.withColumn("pct", round_half_even(F.col("posts") / total * 100, 1))
        .filter(F.col("type").isNotNull())
        .select("account", "type", "posts", "pct")
    )


def carousel_summary(cur: DataFrame) -> DataFrame:
    return cur.groupBy("account").agg(
        F.count_if(F.col("is_carousel")).alias("carousel_count"),
        F.coalesce(
            round_half_even(F.avg(F.when(F.col("is_carousel"), F.col("engagement")))), F.lit(0.0)
        ).alias("carousel_avg_engagement"),
    )


def type_engagement(cur: DataFrame) -> DataFrame:
    """Mean engagement per type; posts without a type form their own row."""
    return cur.groupBy("account", "type").agg(F.avg("engagement").alias("avg_engagement"))


def comment_coverage(cur: DataFrame) -> DataFrame:
    with_comments = F.count_if(F.col("commentsCount") > 0)
    return cur.groupBy("account").agg(
        F.coalesce(F.sum("commentsCount"), F.lit(0).cast("long")).alias("total_comments"),
        with_comments.alias("posts_with_comments"),
        round_half_even(with_comments / F.count(F.lit(1)) * 100).alias("comment_rate"),
    )


def _ranked_posts(cur: DataFrame, ascending: bool, k: int) -> DataFrame:
    eng = F.col("engagement").asc() if ascending else F.col("engagement").desc()
    ranked = top_k(cur.filter(F.col("engagement").isNotNull()), ["account"], [eng, *feed_order()], k)
    return ranked.select(
        "account",
        F.col("rank").cast("int").alias("rank"),
        "id",
        "caption",
        "engagement",
        "likesCount",
        "commentsCount",
        "post_time",
    )


def top_posts(cur: DataFrame, k: int = TOP_POSTS) -> DataFrame:
    """The k posts with the highest engagement; the earlier post in feed order wins ties."""
    return _ranked_posts(cur, ascending=False, k=k)


def worst_posts(cur: DataFrame, k: int = TOP_POSTS) -> DataFrame:
    """The k posts with the lowest engagement; the earlier post in feed order wins ties."""
    return _ranked_posts(cur, ascending=True, k=k)


def post_leaderboard(cur: DataFrame, k: int = LEADERBOARD_POSTS) -> DataFrame:
    """Top k posts over all accounts. `orderBy().limit()` plans as a
    TakeOrderedAndProject: each partition keeps its own k, no full sort."""
    order = [F.col("engagement").desc(), F.col("id").asc()]
    best = cur.filter(F.col("engagement").isNotNull()).orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("post_id"),
        "account",
        F.col("shortCode").alias("shortcode"),
        "post_time",
        "type",
        F.col("likesCount").alias("likes"),
        F.col("commentsCount").alias("comments"),
        "engagement",
        "url",
    )


def engagement_quantiles(cur: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of engagement per account. The
    percentile sketch merges across partitions, so no group is gathered."""
    q = F.percentile_approx("engagement", [0.5, 0.9], accuracy)
    return (
        cur.filter(F.col("engagement").isNotNull())
        .groupBy("account")
        .agg(q.alias("q"))
        .select("account", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"))
    )


_WITH = "WITH " + CURRENT_POSTS_SQL

ENGAGEMENT_SUMMARY_SQL = _WITH + """
SELECT account, count(*) AS total_posts,
       CAST(coalesce(sum(likesCount), 0) AS BIGINT) AS total_likes,
       CAST(coalesce(sum(commentsCount), 0) AS BIGINT) AS total_comments,
       CAST(printf('%.2f', avg(likesCount)) AS DOUBLE) AS avg_likes,
       CAST(printf('%.2f', avg(commentsCount)) AS DOUBLE) AS avg_comments,
       CAST(printf('%.2f', avg(engagement)) AS DOUBLE) AS avg_engagement
FROM cp GROUP BY account"""

ENGAGEMENT_RATE_SQL = _WITH + """,
m AS (SELECT account, CAST(printf('%.2f', avg(engagement)) AS DOUBLE) AS avg_engagement FROM cp GROUP BY account),
f AS (SELECT m.*, CASE WHEN a.followers > 0 THEN a.followers ELSE 10000 END AS followers_used
      FROM m LEFT JOIN accounts a ON a.username = m.account)
SELECT account, avg_engagement, CAST(followers_used AS BIGINT) AS followers_used,
       CAST(printf('%.2f', avg_engagement / followers_used * 100) AS DOUBLE) AS engagement_rate
FROM f"""

CONTENT_TYPE_MIX_SQL = _WITH + """,
t AS (SELECT account, type, count(*) AS posts FROM cp GROUP BY account, type),
s AS (SELECT *, sum(posts) OVER (PARTITION BY account) AS total FROM t)
SELECT account, type, posts, CAST(printf('%.1f', posts / total * 100) AS DOUBLE) AS pct
FROM s WHERE type IS NOT NULL"""

CAROUSEL_SUMMARY_SQL = _WITH + """
SELECT account,
       count(*) FILTER (WHERE coalesce(len(childPosts), 0) > 0) AS carousel_count,
       coalesce(CAST(printf('%.2f', avg(engagement) FILTER (WHERE coalesce(len(childPosts), 0) > 0)) AS DOUBLE), 0.0)
         AS carousel_avg_engagement
FROM cp GROUP BY account"""

TYPE_ENGAGEMENT_SQL = _WITH + """
SELECT account, type, avg(engagement) AS avg_engagement FROM cp GROUP BY account, type"""

COMMENT_COVERAGE_SQL = _WITH + """
SELECT account, CAST(coalesce(sum(commentsCount), 0) AS BIGINT) AS total_comments,
       count(*) FILTER (WHERE commentsCount > 0) AS posts_with_comments,
       CAST(printf('%.2f', (count(*) FILTER (WHERE commentsCount > 0)) / count(*) * 100) AS DOUBLE) AS comment_rate
FROM cp GROUP BY account"""

_RANKED_POSTS_SQL = _WITH + """,
r AS (SELECT account, id, caption, engagement, likesCount, commentsCount, post_time,
             row_number() OVER (PARTITION BY account ORDER BY engagement @DIR@, post_time DESC NULLS LAST, id ASC) AS rank
      FROM cp WHERE engagement IS NOT NULL)
SELECT account, CAST(rank AS INTEGER) AS rank, id, caption, engagement, likesCount, commentsCount, post_time
FROM r WHERE rank <= 5"""
TOP_POSTS_SQL = _RANKED_POSTS_SQL.replace("@DIR@", "DESC")
WORST_POSTS_SQL = _RANKED_POSTS_SQL.replace("@DIR@", "ASC")

POST_LEADERBOARD_SQL = _WITH + """,
r AS (SELECT *, row_number() OVER (ORDER BY engagement DESC, id ASC) AS rank FROM cp WHERE engagement IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, id AS post_id, account, shortCode AS shortcode, post_time, type,
       likesCount AS likes, commentsCount AS comments, engagement, url
FROM r WHERE rank <= 10"""
