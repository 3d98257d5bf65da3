"""Streaming jobs over post records.

enrich_stream      stateless per-record features, appended once per record
post_state_stream, hashtag_count_stream, daily_performance_stream
                   tables that follow the latest record of every post

Tables that follow posts keep the latest record of each in Spark's state store,
so a newer scrape replaces what the post counted for before and a late one
changes nothing, in whatever order they came.

All jobs checkpoint to `<folder>/_checkpoint` and resume from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import caption_language, caption_length, engagement, length_bucket, parse_post_time, utc_date
from feedlens.operators.current import CURRENT_POSTS_SQL as _CURRENT
from feedlens.operators.posts import LENGTH_BUCKET_CASE_SQL as _BUCKETS
from feedlens.streaming.common import append_to_files, follow_posts


# Caption enrichment ---------------------------------------------------------


def enrich_records(records: DataFrame) -> DataFrame:
    n = caption_length("caption")
    return records.select(
        "export_id",
        "pos",
        "id",
        engagement().alias("engagement"),
        n.alias("caption_length"),
        length_bucket(n).alias("length_bucket"),
        caption_language("caption").alias("language"),
    )


def enrich_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Append every record once, enriched, to `folder`/data."""
    return append_to_files(enrich_records(stream), folder)


# Latest records ---------------------------------------------------------------


def post_state_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Latest state of every post and the number of exports that saw it."""
    posts = follow_posts(
        stream, folder, ["ownerUsername", "likesCount", "commentsCount", "scraped_at"],
        times_seen=F.size(F.collect_set("export_id")).cast("bigint"),
    )
    return posts.select(
        "id",
        F.col("ownerUsername").alias("account"),
        F.col("likesCount").alias("likes"),
        F.col("commentsCount").alias("comments"),
        F.col("scraped_at").alias("last_scraped_at"),
        "times_seen",
    )


def hashtag_count_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Uses and posts per account and tag; each post counts with its latest tags."""
    posts = follow_posts(stream, folder, ["ownerUsername", "hashtags"])
    tags = posts.select(F.col("ownerUsername").alias("account"), F.explode(F.array_compact("hashtags")).alias("hashtag"), "id")
    per_post = tags.groupBy("account", "hashtag", "id").agg(F.count(F.lit(1)).alias("_uses"))
    return per_post.groupBy("account", "hashtag").agg(F.sum("_uses").alias("uses"), F.count(F.lit(1)).alias("posts"))


def daily_performance_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Posts and mean counters per account and UTC day of posting."""
    posts = follow_posts(stream, folder, ["ownerUsername", "timestamp", "likesCount", "commentsCount"])
    dated = posts.withColumn("date", utc_date(parse_post_time("timestamp"))).filter(F.col("date").isNotNull())
    return dated.groupBy(F.col("ownerUsername").alias("account"), "date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("likesCount").alias("avg_likes"),
        F.avg("commentsCount").alias("avg_comments"),
        F.avg(engagement()).alias("avg_engagement"),
    )


# Reference SQL (DuckDB) for the final tables after the whole input is read.

CAPTION_ENRICHMENT_SQL = f"""
WITH e AS (
  SELECT export_id, pos, id, likesCount + commentsCount AS engagement,
         CAST(length(caption) AS INTEGER) AS caption_length, caption,
         length(regexp_replace(coalesce(caption, ''), '[^а-яА-ЯёЁ]', '', 'g')) AS cyr,
         length(regexp_replace(coalesce(caption, ''), '[^a-zA-Z]', '', 'g')) AS lat
  FROM posts)
SELECT export_id, pos, id, engagement, caption_length, {_BUCKETS} AS length_bucket,
       CASE WHEN caption IS NULL OR caption = '' THEN 'unknown'
            WHEN cyr > lat THEN 'russian/uzbek_cyrillic'
            WHEN cyr < lat THEN 'uzbek_latin/english'
            ELSE 'mixed' END AS language
FROM e"""

POST_STATE_SQL = """
WITH latest AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, export_id DESC, pos DESC) = 1
),
seen AS (SELECT id, count(DISTINCT export_id) AS times_seen FROM posts GROUP BY id)
SELECT l.id, l.ownerUsername AS account, l.likesCount AS likes, l.commentsCount AS comments,
       l.scraped_at AS last_scraped_at, s.times_seen
FROM latest l JOIN seen s USING (id)"""

HASHTAG_COUNTS_SQL = "WITH " + _CURRENT + """,
occ AS (SELECT account, id, hashtags[i] AS hashtag FROM cp, range(1, coalesce(len(hashtags), 0) + 1) r(i)
        WHERE hashtags[i] IS NOT NULL)
SELECT account, hashtag, count(*) AS uses, count(DISTINCT id) AS posts FROM occ GROUP BY account, hashtag"""

DAILY_PERFORMANCE_SQL = "WITH " + _CURRENT + """
SELECT account, date, count(*) AS posts, avg(likesCount) AS avg_likes, avg(commentsCount) AS avg_comments,
       avg(engagement) AS avg_engagement
FROM cpt WHERE post_time IS NOT NULL GROUP BY account, date"""
