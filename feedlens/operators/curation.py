"""Curation: reduce scraped records to one typed row per post and keep that
table current by upserting later batches on id.

State is two keyed parts:
  records    the latest record of every post id (raw fields)
  sightings  one row per (id, export_id) with its first and last scrape
A batch is reduced to the same two parts on its own (`reduce_batch`), so an
upsert only writes what the batch brings. Merging parts (`merge_parts`)
keeps the latest record per id and the distinct sightings, so merging the
same or older records again changes nothing. The curated view joins the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import parse_post_time
from feedlens.operators.current import current_posts, with_post_measures


def sightings(posts: DataFrame) -> DataFrame:
    return posts.groupBy("id", "export_id").agg(
        F.min("scraped_at").alias("first_scraped_at"), F.max("scraped_at").alias("last_scraped_at")
    )


def reduce_batch(batch: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(records, sightings) of one batch of post records."""
    records = batch.select(*(columns or batch.columns))
    return current_posts(records), sightings(batch)


def merge_parts(records: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge stacked (records, sightings) parts of several batches. Both are
    keyed reductions with map-side partial work, so a post in many parts
    costs the shuffle one row per map task."""
    merged_seen = seen.groupBy("id", "export_id").agg(
        F.min("first_scraped_at").alias("first_scraped_at"), F.max("last_scraped_at").alias("last_scraped_at")
    )
    return current_posts(records), merged_seen


def curated_view(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The curated post table: typed, normalised columns per id."""
    per_id = seen.groupBy("id").agg(
        F.min("first_scraped_at").alias("first_scraped_at"),
        F.max("last_scraped_at").alias("last_scraped_at"),
        F.count(F.lit(1)).alias("times_seen"),
    )
    measured = with_post_measures(records)
    return measured.join(per_id, "id").select(
        "id",
        "account",
        "post_time",
        "type",
        "caption",
        F.col("likesCount").alias("likes"),
        F.col("commentsCount").alias("comments"),
        "engagement",
        "hashtag_count",
        "is_carousel",
        F.coalesce(F.col("isSponsored"), F.lit(False)).alias("is_sponsored"),
        F.coalesce(F.col("isCommentsDisabled"), F.lit(False)).alias("comments_disabled"),
        "first_scraped_at",
        "last_scraped_at",
        "times_seen",
    )


def curate_posts(posts: DataFrame) -> DataFrame:
    """One-shot curation of a whole record table."""
    records, seen = reduce_batch(posts)
    return curated_view(records, seen)


def unparsed_timestamps(posts: DataFrame) -> DataFrame:
    """Number of records whose post time text does not parse."""
    return posts.agg(F.count_if(parse_post_time("timestamp").isNull()).alias("unparsed_timestamps"))


CURATE_POSTS_SQL = """
WITH latest AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, export_id DESC, pos ASC) = 1
),
seen AS (
  SELECT id, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at,
         count(DISTINCT export_id) AS times_seen
  FROM posts GROUP BY id
)
SELECT l.id, l.ownerUsername AS account,
       CASE WHEN regexp_full_match(l.timestamp, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
            THEN TRY_CAST(l.timestamp AS TIMESTAMPTZ) END AS post_time,
       l.type, l.caption, l.likesCount AS likes, l.commentsCount AS comments,
       l.likesCount + l.commentsCount AS engagement,
       CAST(coalesce(len(l.hashtags), 0) AS INTEGER) AS hashtag_count,
       coalesce(len(l.childPosts), 0) > 0 AS is_carousel,
       coalesce(l.isSponsored, false) AS is_sponsored, coalesce(l.isCommentsDisabled, false) AS comments_disabled,
       s.first_scraped_at, s.last_scraped_at, s.times_seen
FROM latest l JOIN seen s USING (id)"""
