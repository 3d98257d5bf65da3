"""Account-level views: identity, accounts without a profile, and the
cross-account scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.current import CURRENT_POSTS_SQL
from feedlens.operators.hashtags import audience_band
from feedlens.operators.ranking import number_rows
from feedlens.operators.timing import elapsed_days


def _per_account_post_counts(posts: DataFrame) -> DataFrame:
    """records and distinct posts per account in two partial aggregations
    (per post, then per account) instead of a distinct count."""
    per_post = posts.groupBy(F.col("ownerUsername").alias("account"), "id").agg(F.count(F.lit(1)).alias("records"))
    return per_post.groupBy("account").agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("posts"))


def account_identity(posts: DataFrame) -> DataFrame:
    """Display name from the latest record that has one, record and post counts."""
    named = F.when(
        F.col("ownerFullName").isNotNull(), F.struct("scraped_at", "export_id", "pos")
    )
    per_post = posts.groupBy(F.col("ownerUsername").alias("account"), "id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max_by("ownerFullName", named).alias("full_name"),
        F.max(named).alias("named_at"),
    )
    return per_post.groupBy("account").agg(
        F.max_by("full_name", "named_at").alias("full_name"),
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("posts"),
    )


def posts_without_profile(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts that post but have no profile row. Posts are aggregated per
    account first, so the anti-join only sees one row per account."""
    counts = _per_account_post_counts(posts)
    profiles = accounts.select(F.col("username").alias("account"))
    return counts.join(profiles, on="account", how="left_anti").select("account", "posts", "records")


def account_benchmark_peers(cur: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account with a profile and a positive audience: its engagement
    rate (mean engagement per post as a percentage of followers, unrounded)
    beside the mean rate of its peers, the accounts of the same audience band
    and category (a missing category is its own group), and the difference.
    Peer means are a grouped aggregate joined back on (band, category), so a
    large peer group is never gathered into one task."""
    per_account = cur.groupBy("account").agg(F.avg("engagement").alias("_eng"))
    profiles = accounts.filter(F.col("followers") > 0).select(
        F.col("username").alias("account"), "followers", F.coalesce(F.col("category"), F.lit("unknown")).alias("category")
    )
    rated = per_account.join(profiles, "account").select(
        "account", audience_band("followers").alias("audience_band"), "category",
        (F.col("_eng") / F.col("followers") * 100).alias("engagement_rate"),
    )
    peers = rated.groupBy("audience_band", "category").agg(
        F.count(F.lit(1)).alias("peer_accounts"), F.avg("engagement_rate").alias("peer_avg_rate")
    )
    return rated.join(peers, ["audience_band", "category"]).select(
        "account", "audience_band", "category", "engagement_rate", "peer_accounts", "peer_avg_rate",
        (F.col("engagement_rate") - F.col("peer_avg_rate")).alias("rate_vs_peers"),
    )


def cross_account_scorecard(cur: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with a known positive audience ranked by engagement rate,
    beside posting cadence and comment coverage (all unrounded)."""
    per_account = cur.groupBy("account").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("engagement").alias("avg_engagement"),
        F.count("post_time").alias("timed_posts"),
        elapsed_days(F.min("post_time"), F.max("post_time")).alias("days"),
        (F.count_if(F.col("commentsCount") > 0) / F.count(F.lit(1)) * 100).alias("comment_rate"),
    )
    audience = accounts.filter(F.col("followers") > 0).select(F.col("username").alias("account"), "followers")
    card = per_account.join(audience, on="account", how="inner").select(
        "account",
        "followers",
        "posts",
        "avg_engagement",
        (F.col("avg_engagement") / F.col("followers") * 100).alias("engagement_rate"),
        F.when(F.coalesce(F.col("days"), F.lit(0)) == 0, F.lit(0.0))
        .otherwise(F.col("timed_posts") / (F.col("days") / 7))
        .alias("posts_per_week"),
        "comment_rate",
    )
    ranked = number_rows(card, [], [F.col("engagement_rate").desc_nulls_last(), F.col("account").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


ACCOUNT_IDENTITY_SQL = """
WITH named AS (
  SELECT ownerUsername AS account, ownerFullName AS full_name
  FROM posts WHERE ownerFullName IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ownerUsername ORDER BY scraped_at DESC, export_id DESC, pos DESC) = 1
),
counts AS (SELECT ownerUsername AS account, count(*) AS records, count(DISTINCT id) AS posts FROM posts GROUP BY 1)
SELECT c.account, n.full_name, c.records, c.posts FROM counts c LEFT JOIN named n USING (account)"""

POSTS_WITHOUT_PROFILE_SQL = """
SELECT ownerUsername AS account, count(DISTINCT id) AS posts, count(*) AS records
FROM posts WHERE ownerUsername NOT IN (SELECT username FROM accounts WHERE username IS NOT NULL)
GROUP BY 1"""

CROSS_ACCOUNT_SCORECARD_SQL = "WITH " + CURRENT_POSTS_SQL + """,
s AS (
  SELECT account, count(*) AS posts, avg(engagement) AS avg_engagement, count(post_time) AS timed,
         (epoch_us(max(post_time)) - epoch_us(min(post_time))) // 86400000000 AS days,
         (count(*) FILTER (WHERE commentsCount > 0)) / count(*) * 100 AS comment_rate
  FROM cp GROUP BY account),
j AS (
  SELECT s.account, a.followers, s.posts, s.avg_engagement, s.avg_engagement / a.followers * 100 AS engagement_rate,
         CASE WHEN coalesce(days, 0) = 0 THEN 0.0 ELSE timed / (days / 7) END AS posts_per_week, s.comment_rate
  FROM s JOIN accounts a ON a.username = s.account WHERE a.followers > 0)
SELECT *, CAST(row_number() OVER (ORDER BY engagement_rate DESC NULLS LAST, account ASC) AS INTEGER) AS rank FROM j"""

ACCOUNT_BENCHMARK_PEERS_SQL = "WITH " + CURRENT_POSTS_SQL + """,
r AS (
  SELECT c.account,
         CASE WHEN a.followers >= 1000000 THEN 'macro' WHEN a.followers >= 100000 THEN 'mid'
              WHEN a.followers >= 10000 THEN 'micro' WHEN a.followers >= 1 THEN 'nano' ELSE 'unknown' END AS audience_band,
         coalesce(a.category, 'unknown') AS category,
         avg(c.engagement) / a.followers * 100 AS engagement_rate
  FROM cp c JOIN accounts a ON a.username = c.account
  WHERE a.followers > 0
  GROUP BY c.account, a.followers, a.category
)
SELECT account, audience_band, category, engagement_rate,
       count(*) OVER (PARTITION BY audience_band, category) AS peer_accounts,
       avg(engagement_rate) OVER (PARTITION BY audience_band, category) AS peer_avg_rate,
       engagement_rate - avg(engagement_rate) OVER (PARTITION BY audience_band, category) AS rate_vs_peers
FROM r"""
