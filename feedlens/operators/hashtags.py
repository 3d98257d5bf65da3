"""Hashtag analytics per account.

Tags are compared exactly (case and script matter). Occurrence-level figures
come from exploding the tag arrays of current posts; every aggregate is keyed
by (account, hashtag) and partially aggregated before the shuffle, so a hot
tag of a hot account is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import round_half_even
from feedlens.operators.current import CURRENT_POSTS_SQL
from feedlens.operators.ranking import top_k

TOP_USED = 15
TOP_PERFORMING = 10
LEADERBOARD_TAGS = 20

# Audience size bands by follower count, lower bound inclusive, upper bound
# exclusive (None: no upper bound). Accounts without a profile or without a
# positive count fall in 'unknown'.
AUDIENCE_BANDS = [("nano", 1, 10_000), ("micro", 10_000, 100_000), ("mid", 100_000, 1_000_000), ("macro", 1_000_000, None)]
UNKNOWN_BAND = "unknown"


def _occurrences(cur: DataFrame) -> DataFrame:
    """(account, id, post_time, engagement, tag_index, hashtag) per non-null tag element."""
    return (
        cur.select("account", "id", "post_time", "engagement", F.posexplode("hashtags").alias("tag_index", "hashtag"))
        .filter(F.col("hashtag").isNotNull())
    )


def _first_seen() -> F.Column:
    """Earliest occurrence in feed order (newest post first, timeless posts
    last, then id), then position in the post's tag list."""
    return F.min(
        F.struct(
            F.col("post_time").isNull().alias("no_time"),
            (-F.unix_micros("post_time")).alias("age"),
            F.col("id"),
            F.col("tag_index"),
        )
    )


def hashtag_stats(cur: DataFrame) -> DataFrame:
    """Uses (repeats in a post count) and rounded mean engagement of those uses."""
    return (
        _occurrences(cur)
        .groupBy("account", "hashtag")
        .agg(F.count(F.lit(1)).alias("uses"), round_half_even(F.avg("engagement")).alias("avg_engagement"))
    )


def tag_ranking_input(cur: DataFrame) -> DataFrame:
    """Uses, mean engagement and first occurrence of every tag of an account:
    what both tag rankings need."""
    return (
        _occurrences(cur)
        .groupBy("account", "hashtag")
        .agg(
            F.count(F.lit(1)).alias("uses"),
            round_half_even(F.avg("engagement")).alias("avg_engagement"),
            _first_seen().alias("first_seen"),
        )
    )


def top_used_hashtags(cur: DataFrame, k: int = TOP_USED) -> DataFrame:
    return rank_by_use(tag_ranking_input(cur), k)


def rank_by_use(tags: DataFrame, k: int) -> DataFrame:
    ranked = top_k(tags, ["account"], [F.col("uses").desc(), F.col("first_seen").asc()], k)
    return ranked.select("account", F.col("rank").cast("int").alias("rank"), "hashtag", "uses")


def top_performing_hashtags(cur: DataFrame, k: int = TOP_PERFORMING) -> DataFrame:
    return rank_by_engagement(tag_ranking_input(cur), k)


def rank_by_engagement(tags: DataFrame, k: int) -> DataFrame:
    """Ranked on the rounded mean, first seen wins ties; no minimum usage."""
    ranked = top_k(tags.filter(F.col("avg_engagement").isNotNull()), ["account"], [F.col("avg_engagement").desc(), F.col("first_seen").asc()], k)
    return ranked.select("account", F.col("rank").cast("int").alias("rank"), "hashtag", "avg_engagement")


def unique_hashtag_count(cur: DataFrame) -> DataFrame:
    """Distinct tags per account, 0 for accounts without tags."""
    tags = cur.select("account", F.explode_outer("hashtags").alias("hashtag"))
    return tags.groupBy("account").agg(F.count_distinct("hashtag").alias("total_unique"))


def approx_unique_hashtags(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tags per account over all records.
    The sketch is merged across partitions; accounts without tags give 0."""
    tags = posts.select(F.col("ownerUsername").alias("account"), F.explode_outer("hashtags").alias("hashtag"))
    return tags.groupBy("account").agg(F.approx_count_distinct("hashtag", rsd).alias("approx_unique"))


def hashtag_performance(cur: DataFrame) -> DataFrame:
    """Distinct posts per tag and the unrounded mean engagement over the
    (tag occurrence x post) rows, so a tag repeated in a post adds weight.

    Current posts hold one row per id, so the occurrence-to-post join is the
    explode itself. Two partial aggregations replace a distinct count: first
    per (account, hashtag, id), then per (account, hashtag)."""
    per_post = (
        _occurrences(cur)
        .groupBy("account", "hashtag", "id")
        .agg(F.count(F.lit(1)).alias("n"), F.first("engagement").alias("engagement"))
    )
    weighted = F.when(F.col("engagement").isNotNull(), F.col("n"))
    return per_post.groupBy("account", "hashtag").agg(
        F.count(F.lit(1)).alias("usage_count"),
        (F.sum(F.col("engagement") * F.col("n")) / F.sum(weighted)).alias("avg_engagement"),
    )


def audience_band(followers: F.Column | str) -> F.Column:
    f = F.col(followers) if isinstance(followers, str) else followers
    band = None
    for label, low, high in AUDIENCE_BANDS:
        cond = f >= low if high is None else (f >= low) & (f < high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return band.otherwise(F.lit(UNKNOWN_BAND))


def hashtag_reach_by_account_size(cur: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per hashtag and audience band of the accounts using it: accounts,
    uses (repeats count) and the unrounded mean engagement of those uses.
    Tags are first reduced per (account, hashtag), so the join to the
    profiles sees one row per account and tag, not one per use."""
    per_account = _occurrences(cur).groupBy("account", "hashtag").agg(
        F.count(F.lit(1)).alias("uses"),
        F.sum("engagement").alias("_eng"),
        F.count("engagement").alias("_eng_n"),
    )
    sized = per_account.join(accounts.select(F.col("username").alias("account"), "followers"), "account", "left")
    return sized.groupBy("hashtag", audience_band("followers").alias("audience_band")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("uses").alias("uses"),
        (F.sum("_eng") / F.sum("_eng_n")).alias("avg_engagement"),
    )


def hashtag_leaderboard(cur: DataFrame, k: int = LEADERBOARD_TAGS) -> DataFrame:
    perf = hashtag_performance(cur).filter(F.col("avg_engagement").isNotNull())
    ranked = top_k(perf, ["account"], [F.col("avg_engagement").desc(), F.col("hashtag").asc()], k)
    return ranked.select("account", F.col("rank").cast("int").alias("rank"), "hashtag", "usage_count", "avg_engagement")


_WITH = "WITH " + CURRENT_POSTS_SQL
_OCC_SQL = """,
occ AS (
  SELECT account, id, post_time, engagement, i - 1 AS tag_index, hashtags[i] AS hashtag
  FROM cp, range(1, coalesce(len(hashtags), 0) + 1) r(i)
  WHERE hashtags[i] IS NOT NULL
)"""

HASHTAG_STATS_SQL = _WITH + _OCC_SQL + """
SELECT account, hashtag, count(*) AS uses, CAST(printf('%.2f', avg(engagement)) AS DOUBLE) AS avg_engagement
FROM occ GROUP BY account, hashtag"""

_TAG_RANK_SQL = _WITH + _OCC_SQL + """,
fs AS (
  SELECT account, hashtag, count(*) AS uses, CAST(printf('%.2f', avg(engagement)) AS DOUBLE) AS avg_engagement,
         min((post_time IS NULL, -epoch_us(post_time), id, tag_index)) AS first_seen
  FROM occ GROUP BY account, hashtag)"""

TOP_USED_HASHTAGS_SQL = _TAG_RANK_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY uses DESC, first_seen) AS rank FROM fs)
SELECT account, CAST(rank AS INTEGER) AS rank, hashtag, uses FROM r WHERE rank <= 15"""

TOP_PERFORMING_HASHTAGS_SQL = _TAG_RANK_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY avg_engagement DESC, first_seen) AS rank
      FROM fs WHERE avg_engagement IS NOT NULL)
SELECT account, CAST(rank AS INTEGER) AS rank, hashtag, avg_engagement FROM r WHERE rank <= 10"""

UNIQUE_HASHTAG_COUNT_SQL = _WITH + """
SELECT account, count(DISTINCT h) AS total_unique
FROM (SELECT account, unnest(CASE WHEN len(hashtags) > 0 THEN hashtags ELSE [NULL] END) AS h FROM cp)
GROUP BY account"""

HASHTAG_PERFORMANCE_SQL = _WITH + """,
h AS (SELECT id AS post_id, account, hashtags[i] AS hashtag FROM cp, range(1, coalesce(len(hashtags), 0) + 1) r(i)
      WHERE hashtags[i] IS NOT NULL),
p AS (SELECT id AS post_id, account, engagement FROM cp)
SELECT h.account, h.hashtag, count(DISTINCT p.post_id) AS usage_count, avg(p.engagement) AS avg_engagement
FROM h JOIN p ON h.post_id = p.post_id AND h.account = p.account
GROUP BY h.account, h.hashtag"""

HASHTAG_LEADERBOARD_SQL = """
SELECT account, CAST(rank AS INTEGER) AS rank, hashtag, usage_count, avg_engagement FROM (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY avg_engagement DESC, hashtag ASC) AS rank
  FROM (""" + HASHTAG_PERFORMANCE_SQL + """) perf WHERE avg_engagement IS NOT NULL
) WHERE rank <= 20"""

HASHTAG_REACH_BY_ACCOUNT_SIZE_SQL = _WITH + _OCC_SQL + """,
sized AS (
  SELECT o.*, CASE WHEN a.followers >= 1000000 THEN 'macro' WHEN a.followers >= 100000 THEN 'mid'
                   WHEN a.followers >= 10000 THEN 'micro' WHEN a.followers >= 1 THEN 'nano' ELSE 'unknown' END AS band
  FROM occ o LEFT JOIN accounts a ON a.username = o.account
)
SELECT hashtag, band AS audience_band, count(DISTINCT account) AS accounts, count(*) AS uses,
       avg(engagement) AS avg_engagement
FROM sized GROUP BY hashtag, band"""
