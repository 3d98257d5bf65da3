"""Posting-time analytics per account (all calendar parts in UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import month_name, round_half_even, utc_date, utc_hour, weekday_name, weekday_number
from feedlens.functions.time import MICROS_PER_DAY
from feedlens.operators.current import CURRENT_POSTS_SQL
from feedlens.operators.ranking import top_k

BEST_SLOTS = 5
# The posting window recommended after the best hour, in hours (not wrapped at midnight).
PEAK_WINDOW_HOURS = 2
# Calendar days that the running figures of the daily timeline cover.
TIMELINE_DAYS = 7


def _timed(cur: DataFrame) -> DataFrame:
    return cur.filter(F.col("post_time").isNotNull())


def hourly_engagement(cur: DataFrame) -> DataFrame:
    return (
        _timed(cur)
        .groupBy("account", utc_hour("post_time").alias("hour"))
        .agg(F.avg("engagement").alias("avg_engagement"), F.count(F.lit(1)).alias("posts"))
    )


def engagement_by_format_and_hour(cur: DataFrame) -> DataFrame:
    """Per account, UTC posting hour and content type: posts and unrounded
    mean engagement, with `format_rank` ordering the types of each hour by
    mean engagement (1 = the format that did best in that slot; ties go to
    the type name). Posts without a time or a type are left out. The rank
    window runs over the aggregated rows: a handful of types per hour."""
    slots = (
        _timed(cur)
        .filter(F.col("type").isNotNull())
        .groupBy("account", utc_hour("post_time").alias("hour"), "type")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("engagement").alias("avg_engagement"))
    )
    w = Window.partitionBy("account", "hour").orderBy(F.col("avg_engagement").desc_nulls_last(), F.col("type").asc())
    return slots.withColumn("format_rank", F.row_number().over(w).cast("int"))


def weekday_engagement(cur: DataFrame) -> DataFrame:
    return (
        _timed(cur)
        .groupBy("account", weekday_name("post_time").alias("day_of_week"))
        .agg(F.avg("engagement").alias("avg_engagement"))
    )


def posts_by_month(cur: DataFrame) -> DataFrame:
    """Posts per calendar month name, the same month of different years pooled."""
    return _timed(cur).groupBy("account", month_name("post_time").alias("month")).agg(F.count(F.lit(1)).alias("posts"))


def elapsed_days(first: F.Column, last: F.Column) -> F.Column:
    """Whole elapsed days between two instants (23 hours across midnight is 0)."""
    return F.floor((F.unix_micros(last) - F.unix_micros(first)) / F.lit(MICROS_PER_DAY)).cast("long")


def posting_cadence(cur: DataFrame) -> DataFrame:
    """Span of posting in whole days and posts per week (2 decimals); 0 a week for a 0-day span."""
    spans = _timed(cur).groupBy("account").agg(
        F.count(F.lit(1)).alias("posts"),
        elapsed_days(F.min("post_time"), F.max("post_time")).alias("date_range_days"),
    )
    per_week = F.when(F.col("date_range_days") == 0, F.lit(0.0)).otherwise(
        round_half_even(F.col("posts") / (F.col("date_range_days") / 7))
    )
    return spans.withColumn("posts_per_week", per_week)


def best_hours(cur: DataFrame, k: int = BEST_SLOTS) -> DataFrame:
    hours = hourly_engagement(cur).filter(F.col("avg_engagement").isNotNull())
    ranked = top_k(hours, ["account"], [F.col("avg_engagement").desc(), F.col("hour").asc()], k)
    return ranked.select("account", F.col("rank").cast("int").alias("rank"), "hour", "avg_engagement", "posts")


def best_weekdays(cur: DataFrame, k: int = BEST_SLOTS) -> DataFrame:
    days = (
        _timed(cur)
        .groupBy("account", weekday_name("post_time").alias("day_of_week"))
        .agg(F.avg("engagement").alias("avg_engagement"), F.min(weekday_number("post_time")).alias("weekday"))
        .filter(F.col("avg_engagement").isNotNull())
    )
    ranked = top_k(days, ["account"], [F.col("avg_engagement").desc(), F.col("weekday").asc()], k)
    return ranked.select("account", F.col("rank").cast("int").alias("rank"), "day_of_week", "avg_engagement")


def peak_posting_window(cur: DataFrame, width: int = PEAK_WINDOW_HOURS) -> DataFrame:
    return peak_window(best_hours(cur, k=1), width)


def peak_window(best: DataFrame, width: int = PEAK_WINDOW_HOURS) -> DataFrame:
    """The posting window that starts with each account's best hour."""
    return best.select("account", F.col("hour").alias("start_hour"), (F.col("hour") + width).alias("end_hour"))


def hour_leaderboard(cur: DataFrame) -> DataFrame:
    """Every posting hour as two-digit text (posts without a time form one
    NULL hour), ranked by mean engagement, NULL means and hours last."""
    hour_text = F.lpad(utc_hour("post_time").cast("string"), 2, "0")
    hours = cur.groupBy("account", hour_text.alias("hour")).agg(F.avg("engagement").alias("avg_eng"))
    # Every account has at most 25 rows here, so this window is small.
    w = Window.partitionBy("account").orderBy(F.col("avg_eng").desc_nulls_last(), F.col("hour").asc_nulls_last())
    return hours.withColumn("rank", F.row_number().over(w).cast("int"))


def daily_post_performance(cur: DataFrame) -> DataFrame:
    """Posts and unrounded means per account and UTC day; posts without a
    time form one NULL-date row per account; no gap filling."""
    return cur.groupBy("account", utc_date("post_time").alias("date")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("likesCount").alias("avg_likes"),
        F.avg("commentsCount").alias("avg_comments"),
        F.avg("engagement").alias("avg_engagement"),
    )


def daily_timeline(cur: DataFrame, days: int = TIMELINE_DAYS) -> DataFrame:
    """The daily figures in date order, beside posts and mean engagement of the
    last `days` calendar days. Days without posts give no row but keep their
    place, since the window spans dates and not rows. Every post weighs the
    same: sums and counts are added up, not daily means. Posts without a time
    form one row with a NULL date and no running figures. The window runs over
    one row per account and day."""
    daily = cur.groupBy("account", utc_date("post_time").alias("date")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("likesCount").alias("avg_likes"),
        F.avg("commentsCount").alias("avg_comments"),
        F.avg("engagement").alias("avg_engagement"),
        F.sum("engagement").alias("_sum"),
        F.count("engagement").alias("_n"),
    )
    recent = Window.partitionBy("account").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    dated = F.col("date").isNotNull()
    rows = daily.select(
        "account", "date", "posts", "avg_likes", "avg_comments", "avg_engagement",
        F.when(dated, F.sum("posts").over(recent)).alias(f"posts_{days}d"),
        F.when(dated, F.try_divide(F.sum("_sum").over(recent), F.sum("_n").over(recent))).alias(f"avg_engagement_{days}d"),
    )
    return rows.orderBy("account", F.col("date").asc_nulls_first())


_WITH = "WITH " + CURRENT_POSTS_SQL

HOURLY_ENGAGEMENT_SQL = _WITH + """
SELECT account, hour, avg(engagement) AS avg_engagement, count(*) AS posts
FROM cpt WHERE post_time IS NOT NULL GROUP BY account, hour"""

ENGAGEMENT_BY_FORMAT_AND_HOUR_SQL = _WITH + """,
s AS (SELECT account, hour, type, count(*) AS posts, avg(engagement) AS avg_engagement
      FROM cpt WHERE post_time IS NOT NULL AND type IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY account, hour ORDER BY avg_engagement DESC NULLS LAST, type) AS INTEGER)
       AS format_rank
FROM s"""

WEEKDAY_ENGAGEMENT_SQL = _WITH + """
SELECT account, dayname(date) AS day_of_week, avg(engagement) AS avg_engagement
FROM cpt WHERE post_time IS NOT NULL GROUP BY ALL"""

POSTS_BY_MONTH_SQL = _WITH + """
SELECT account, monthname(date) AS month, count(*) AS posts
FROM cpt WHERE post_time IS NOT NULL GROUP BY ALL"""

POSTING_CADENCE_SQL = _WITH + """,
s AS (SELECT account, count(*) AS posts,
             CAST((epoch_us(max(post_time)) - epoch_us(min(post_time))) // 86400000000 AS BIGINT) AS date_range_days
      FROM cp WHERE post_time IS NOT NULL GROUP BY account)
SELECT account, posts, date_range_days,
       CASE WHEN date_range_days = 0 THEN 0.0
            ELSE CAST(printf('%.2f', posts / (date_range_days / 7)) AS DOUBLE) END AS posts_per_week
FROM s"""

BEST_HOURS_SQL = _WITH + """,
h AS (SELECT account, hour, avg(engagement) AS avg_engagement, count(*) AS posts
      FROM cpt WHERE post_time IS NOT NULL GROUP BY account, hour),
r AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY avg_engagement DESC, hour) AS rank
      FROM h WHERE avg_engagement IS NOT NULL)
SELECT account, CAST(rank AS INTEGER) AS rank, hour, avg_engagement, posts FROM r WHERE rank <= 5"""

BEST_WEEKDAYS_SQL = _WITH + """,
d AS (SELECT account, dayname(date) AS day_of_week, min(isodow(date)) AS dow, avg(engagement) AS avg_engagement
      FROM cpt WHERE post_time IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY avg_engagement DESC, dow) AS rank
      FROM d WHERE avg_engagement IS NOT NULL)
SELECT account, CAST(rank AS INTEGER) AS rank, day_of_week, avg_engagement FROM r WHERE rank <= 5"""

PEAK_POSTING_WINDOW_SQL = _WITH + """,
h AS (SELECT account, hour, avg(engagement) AS avg_engagement
      FROM cpt WHERE post_time IS NOT NULL GROUP BY account, hour),
r AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY avg_engagement DESC, hour) AS rank
      FROM h WHERE avg_engagement IS NOT NULL)
SELECT account, hour AS start_hour, hour + 2 AS end_hour FROM r WHERE rank = 1"""

HOUR_LEADERBOARD_SQL = _WITH + """,
h AS (SELECT account, lpad(CAST(hour AS VARCHAR), 2, '0') AS hour, avg(engagement) AS avg_eng
      FROM cpt GROUP BY ALL)
SELECT account, hour, avg_eng,
       CAST(row_number() OVER (PARTITION BY account ORDER BY avg_eng DESC NULLS LAST, hour ASC NULLS LAST) AS INTEGER) AS rank
FROM h"""

DAILY_POST_PERFORMANCE_SQL = _WITH + """
SELECT account, date, count(*) AS posts, avg(likesCount) AS avg_likes, avg(commentsCount) AS avg_comments,
       avg(engagement) AS avg_engagement
FROM cpt GROUP BY account, date"""

DAILY_TIMELINE_SQL = _WITH + """,
d AS (SELECT account, date, count(*) AS posts, avg(likesCount) AS avg_likes, avg(commentsCount) AS avg_comments,
             avg(engagement) AS avg_engagement
      FROM cpt GROUP BY account, date),
near AS (SELECT d.account, d.date, count(*) AS posts_7d, avg(p.engagement) AS avg_engagement_7d
         FROM d JOIN cpt p ON p.account = d.account AND p.date BETWEEN d.date - 6 AND d.date GROUP BY ALL)
SELECT d.*, posts_7d, avg_engagement_7d FROM d LEFT JOIN near USING (account, date)
ORDER BY account, date NULLS FIRST"""
