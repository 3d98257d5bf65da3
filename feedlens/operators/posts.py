"""Per-post tables: the relational export (posts, hashtags, comments), flat
metrics, the enriched copy and per-post feature columns. All are narrow
projections or explodes over current posts: no shuffle beyond the dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import (
    caption_language,
    cyrillic_letters,
    latin_letters,
    length_bucket,
    month_name,
    utc_date,
    utc_hour,
    weekday_name,
)
from feedlens.operators.current import CURRENT_POSTS_SQL

PREVIEW_CHARS = 100


def posts_table(cur: DataFrame) -> DataFrame:
    """Relational parent table: renamed columns, engagement, flags default to false."""
    return cur.select(
        F.col("id").alias("post_id"),
        "account",
        F.col("shortCode").alias("shortcode"),
        F.col("post_time").alias("timestamp"),
        "type",
        "caption",
        F.col("likesCount").alias("likes"),
        F.col("commentsCount").alias("comments"),
        "engagement",
        "url",
        F.coalesce(F.col("isSponsored"), F.lit(False)).alias("is_sponsored"),
        F.coalesce(F.col("isCommentsDisabled"), F.lit(False)).alias("comments_disabled"),
    )


def flat_post_metrics(cur: DataFrame) -> DataFrame:
    """One flat metrics row per post."""
    return cur.select(
        F.col("id").alias("post_id"),
        F.col("post_time").alias("timestamp"),
        "type",
        F.col("likesCount").alias("likes"),
        F.col("commentsCount").alias("comments"),
        "engagement",
        "caption_length",
        "hashtag_count",
        "is_carousel",
        "url",
    )


def enriched_posts(cur: DataFrame) -> DataFrame:
    """All analysis fields with nesting kept and derived columns added."""
    return cur.select(
        "id",
        "account",
        "post_time",
        "type",
        "caption",
        "hashtags",
        "latestComments",
        "engagement",
        "caption_length",
        "hashtag_count",
        "is_carousel",
    )


def hashtag_occurrences(cur: DataFrame) -> DataFrame:
    """One row per tag element, case, script and repeats kept."""
    return cur.select(
        F.col("id").alias("post_id"), "account", F.posexplode("hashtags").alias("tag_index", "hashtag")
    ).withColumn("tag_index", F.col("tag_index").cast("int"))


def comment_rows(cur: DataFrame, with_account: bool = False) -> DataFrame:
    """One row per embedded comment; missing strings become '', likes 0."""
    extra = ["account"] if with_account else []
    exploded = cur.select(
        F.col("id").alias("post_id"), *extra, F.posexplode("latestComments").alias("comment_index", "c")
    )
    return exploded.select(
        "post_id",
        *extra,
        F.col("comment_index").cast("int").alias("comment_index"),
        F.coalesce(F.col("c.id"), F.lit("")).alias("comment_id"),
        F.coalesce(F.col("c.ownerUsername"), F.lit("")).alias("username"),
        F.coalesce(F.col("c.text"), F.lit("")).alias("text"),
        F.coalesce(F.col("c.timestamp"), F.lit("")).alias("timestamp"),
        F.coalesce(F.col("c.likesCount"), F.lit(0).cast("long")).alias("likes"),
    )


def question_comments(cur: DataFrame) -> DataFrame:
    """Embedded comments whose text contains an ASCII '?' (author not checked)."""
    exploded = cur.select(
        F.col("id").alias("post_id"), "account", F.posexplode("latestComments").alias("comment_index", "c")
    )
    return exploded.filter(F.col("c.text").contains("?")).select(
        "post_id", "account", F.col("comment_index").cast("int").alias("comment_index"), F.col("c.text").alias("text")
    )


def post_time_features(cur: DataFrame) -> DataFrame:
    t = F.col("post_time")
    return cur.select(
        "id",
        "post_time",
        utc_date(t).alias("date"),
        utc_hour(t).alias("hour"),
        weekday_name(t).alias("day_of_week"),
        month_name(t).alias("month"),
    )


def caption_language_labels(cur: DataFrame) -> DataFrame:
    return cur.select(
        "id",
        cyrillic_letters("caption").alias("cyrillic"),
        latin_letters("caption").alias("latin"),
        caption_language("caption").alias("language"),
    )


def caption_length_buckets(cur: DataFrame) -> DataFrame:
    return cur.select("id", "caption_length", length_bucket("caption_length").alias("length_bucket"))


def post_preview(cur: DataFrame, chars: int = PREVIEW_CHARS) -> DataFrame:
    """Caption cut to `chars` code points plus '...' when cut; date or 'N/A'."""
    caption = F.coalesce(F.col("caption"), F.lit(""))
    preview = F.when(F.length(caption) > chars, F.concat(F.substring(caption, 1, chars), F.lit("..."))).otherwise(caption)
    label = F.coalesce(F.date_format(utc_date("post_time"), "yyyy-MM-dd"), F.lit("N/A"))
    return cur.select("id", preview.alias("preview"), label.alias("date_label"))


def post_feature_summary(cur: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Per-post engagement, caption and timing features beside the `keys`."""
    t = F.col("post_time")
    return cur.select(
        *keys,
        "account",
        "post_time",
        "type",
        "likesCount",
        "commentsCount",
        "engagement",
        "caption_length",
        caption_language("caption").alias("language"),
        weekday_name(t).alias("day_of_week"),
        utc_hour(t).alias("hour"),
    )


_WITH = "WITH " + CURRENT_POSTS_SQL

POSTS_TABLE_SQL = _WITH + """
SELECT id AS post_id, account, shortCode AS shortcode, post_time AS timestamp, type, caption,
       likesCount AS likes, commentsCount AS comments, engagement, url,
       coalesce(isSponsored, false) AS is_sponsored, coalesce(isCommentsDisabled, false) AS comments_disabled
FROM cp"""

FLAT_POST_METRICS_SQL = _WITH + """
SELECT id AS post_id, post_time AS timestamp, type, likesCount AS likes, commentsCount AS comments,
       engagement, caption_length, CAST(coalesce(len(hashtags), 0) AS INTEGER) AS hashtag_count,
       coalesce(len(childPosts), 0) > 0 AS is_carousel, url
FROM cp"""

HASHTAG_OCCURRENCES_SQL = _WITH + """
SELECT id AS post_id, account, CAST(i - 1 AS INTEGER) AS tag_index, hashtags[i] AS hashtag
FROM cp, range(1, coalesce(len(hashtags), 0) + 1) r(i)"""

COMMENT_ROWS_SQL = _WITH + """
SELECT id AS post_id, CAST(i - 1 AS INTEGER) AS comment_index,
       coalesce(latestComments[i].id, '') AS comment_id,
       coalesce(latestComments[i].ownerUsername, '') AS username,
       coalesce(latestComments[i].text, '') AS text,
       coalesce(latestComments[i].timestamp, '') AS timestamp,
       coalesce(latestComments[i].likesCount, 0) AS likes
FROM cp, range(1, coalesce(len(latestComments), 0) + 1) r(i)"""

QUESTION_COMMENTS_SQL = _WITH + """
SELECT id AS post_id, account, CAST(i - 1 AS INTEGER) AS comment_index, latestComments[i].text AS text
FROM cp, range(1, coalesce(len(latestComments), 0) + 1) r(i)
WHERE contains(latestComments[i].text, '?')"""

POST_TIME_FEATURES_SQL = _WITH + """
SELECT id, post_time, date, hour, dayname(date) AS day_of_week, monthname(date) AS month FROM cpt"""

CAPTION_LANGUAGE_SQL = _WITH + """,
counts AS (
  SELECT id, caption,
         CAST(length(regexp_replace(coalesce(caption, ''), '[^а-яА-ЯёЁ]', '', 'g')) AS INTEGER) AS cyrillic,
         CAST(length(regexp_replace(coalesce(caption, ''), '[^a-zA-Z]', '', 'g')) AS INTEGER) AS latin
  FROM cp)
SELECT id, cyrillic, latin,
       CASE WHEN caption IS NULL OR caption = '' THEN 'unknown'
            WHEN cyrillic > latin THEN 'russian/uzbek_cyrillic'
            WHEN cyrillic < latin THEN 'uzbek_latin/english'
            ELSE 'mixed' END AS language
FROM counts"""

LENGTH_BUCKET_CASE_SQL = """CASE WHEN caption_length > 0 AND caption_length <= 500 THEN 'Short'
            WHEN caption_length > 500 AND caption_length <= 1000 THEN 'Medium'
            WHEN caption_length > 1000 AND caption_length <= 2000 THEN 'Long'
            WHEN caption_length > 2000 AND caption_length <= 5000 THEN 'Very Long' END"""

CAPTION_LENGTH_BUCKET_SQL = _WITH + f"""
SELECT id, caption_length, {LENGTH_BUCKET_CASE_SQL} AS length_bucket FROM cp"""

POST_PREVIEW_SQL = _WITH + """
SELECT id,
       CASE WHEN length(coalesce(caption, '')) > 100 THEN substring(caption, 1, 100) || '...' ELSE coalesce(caption, '') END AS preview,
       coalesce(strftime(date, '%Y-%m-%d'), 'N/A') AS date_label
FROM cpt"""

POST_FEATURE_SUMMARY_SQL = _WITH + """,
counts AS (
  SELECT *,
         length(regexp_replace(coalesce(caption, ''), '[^а-яА-ЯёЁ]', '', 'g')) AS cyr,
         length(regexp_replace(coalesce(caption, ''), '[^a-zA-Z]', '', 'g')) AS lat
  FROM cpt)
SELECT id, account, post_time, type, likesCount, commentsCount, engagement, caption_length,
       CASE WHEN caption IS NULL OR caption = '' THEN 'unknown'
            WHEN cyr > lat THEN 'russian/uzbek_cyrillic'
            WHEN cyr < lat THEN 'uzbek_latin/english'
            ELSE 'mixed' END AS language,
       dayname(date) AS day_of_week, hour
FROM counts"""

ENRICHED_POSTS_SQL = _WITH + """
SELECT id, account, post_time, type, caption, hashtags, latestComments, engagement, caption_length,
       CAST(coalesce(len(hashtags), 0) AS INTEGER) AS hashtag_count,
       coalesce(len(childPosts), 0) > 0 AS is_carousel
FROM cp"""
