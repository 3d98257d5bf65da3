"""Current posts.

A post is scraped many times: each export that sees it stores a record, some
records are stored twice, and later scrapes carry larger counters or an
edited caption. Analyses read the *current* post: per id, the record with
the latest `scraped_at`.

The dedup is a `row_number() == 1` window. Spark plans it with a partial
`WindowGroupLimit` on the map side, so every map task forwards at most one
record per id before the shuffle: a post seen in a huge number of records
(or a record stored many times) cannot overload the reducer that owns it.
Unused columns are pruned through the window down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import (
    caption_language,
    caption_length,
    engagement,
    hashtag_count,
    is_carousel,
    parse_post_time,
)
from feedlens.functions.text import caption_topics, content_format_tags, theme_tags

# Latest scrape first; equal scrape times fall back to the later export and
# the later position, so the choice is deterministic.
def latest_record_order() -> list[Column]:
    return [F.col("scraped_at").desc(), F.col("export_id").desc(), F.col("pos").desc()]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key group under `order`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def current_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: the record with the latest scraped_at."""
    return latest_per_key(posts, ["id"], latest_record_order())


def with_post_measures(posts: DataFrame) -> DataFrame:
    """Add the standard per-post columns. Catalyst drops whichever ones a
    query does not use, so adding them all costs nothing."""
    # In a projection of its own, so that all keyword tests share one lower-casing.
    lowered = posts.withColumn("_low", F.coalesce(F.lower("caption"), F.lit("")))
    return lowered.withColumns(
        {
            "account": F.col("ownerUsername"),
            "engagement": engagement(),
            "post_time": parse_post_time("timestamp"),
            "caption_length": caption_length("caption"),
            "hashtag_count": hashtag_count("hashtags"),
            "is_carousel": is_carousel("childPosts"),
            "language": caption_language("caption"),
            "topics": caption_topics("_low"),
            "content_types": content_format_tags("_low", lowered=True),
            "key_themes": theme_tags("_low", lowered=True),
        }
    ).drop("_low")


def current_post_measures(posts: DataFrame) -> DataFrame:
    """Current posts with the standard per-post columns. These are computed
    per record before the latest record is picked, so that a job that needs only
    them never shuffles captions."""
    return current_posts(with_post_measures(posts))


def feed_order() -> list[Column]:
    """Feed order: newest post time first, posts without a time last, then id."""
    return [F.col("post_time").desc_nulls_last(), F.col("id").asc()]


# DuckDB form of the same definitions, used as the prefix of the reference
# SQL that tests compare the operators with.
POST_TIME_SQL = (
    r"CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')"
    r" THEN TRY_CAST(timestamp AS TIMESTAMPTZ) END"
)
CURRENT_POSTS_SQL = f"""
cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, export_id DESC, pos DESC) = 1
),
cp AS (
  SELECT *, ownerUsername AS account,
         likesCount + commentsCount AS engagement,
         {POST_TIME_SQL} AS post_time,
         CAST(length(caption) AS INTEGER) AS caption_length
  FROM cur
),
cpt AS (
  SELECT *,
         CAST((epoch_us(post_time) // 3600000000) % 24 AS INTEGER) AS hour,
         DATE '1970-01-01' + CAST(epoch_us(post_time) // 86400000000 AS INTEGER) AS date
  FROM cp
)"""
UNIQUE_HITS_SQL = """
hits AS (
  SELECT * REPLACE (coalesce(text, '') AS text, coalesce(url, '') AS url) FROM search_results
  QUALIFY row_number() OVER (PARTITION BY query_id, pos ORDER BY result_id) = 1
)"""
