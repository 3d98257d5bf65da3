"""Daily figures that are published once, when a day closes.

A day closes a fixed time after it ends, so all days are compared at the same age.
A record belongs to a day if its post was made then and it was scraped before the day
closed. Spark's state store holds the latest record of each post of the open days; the
watermark, which follows the scrape times, says when a day is over. Closed days leave
the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import parse_post_time, utc_date
from feedlens.operators.current import POST_TIME_SQL
from feedlens.streaming.common import append_to_files

OPEN_DAYS = 30


def _dated(records: DataFrame, open_days: int) -> DataFrame:
    """Records with a post time, their day and the moment it closes."""
    day = utc_date(parse_post_time("timestamp"))
    return records.select(
        F.col("ownerUsername").alias("account"), day.alias("date"), "id", "scraped_at", "export_id", "pos", "likesCount", "commentsCount",
        F.timestamp_seconds((F.unix_date(day) + 1 + open_days) * 86_400).alias("closed_at"),
    ).filter(F.col("date").isNotNull())


def closed_day_figures(records: DataFrame, open_days: int = OPEN_DAYS) -> DataFrame:
    """The figures of each account and day, as a stream in append mode.

    Spark goes by the slower of two clocks, the closing times of the days and the scrape
    times, so a day is over once a record was scraped at or after its closing time. Scrape
    times take part as groups without a post, which are left out at the end. Days close at
    midnight, so a scrape time counts as the midnight before it: that closes the same days
    and leaves one such group per day in the state, not one per scrape time."""
    in_time = _dated(records, open_days).filter(F.col("scraped_at") < F.col("closed_at")).withWatermark("closed_at", "0 seconds").select(
        "closed_at", "account", "date", "id",
        F.struct(F.struct("scraped_at", "export_id", "pos").alias("version"), "likesCount", "commentsCount").alias("record"),
    )
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in in_time.schema if f.name != "closed_at"]
    scraped = F.unix_seconds("scraped_at")
    midnight = F.timestamp_seconds(scraped - F.pmod(scraped, F.lit(86_400)))
    clock = records.select(midnight.alias("closed_at"), *nothing).withWatermark("closed_at", "0 seconds")
    posts = in_time.union(clock).groupBy("closed_at", "account", "date", "id").agg(F.max_by("record", "record.version").alias("record"))
    return posts.groupBy("closed_at", "account", "date").agg(
        F.count("id").alias("posts"),
        F.avg("record.likesCount").alias("avg_likes"),
        F.avg("record.commentsCount").alias("avg_comments"),
        F.avg(F.col("record.likesCount") + F.col("record.commentsCount")).alias("avg_engagement"),
    ).filter("posts > 0").select("account", "date", "closed_at", "posts", "avg_likes", "avg_comments", "avg_engagement")


def closed_days_stream(stream: DataFrame, folder: str, open_days: int = OPEN_DAYS) -> DataFrame:
    """Read `stream`, which delivers records in the order of their scrape times, to
    its end and append the days that close to `folder`/days. Records that come too late go to
    `folder`/late. Run again on the same folder, it goes on where it stopped."""
    days = append_to_files(closed_day_figures(stream, open_days), f"{folder}/days")
    late = _dated(stream, open_days).filter(F.col("scraped_at") >= F.col("closed_at"))
    append_to_files(late.select("account", "date", "id", "scraped_at"), f"{folder}/late")
    return days


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """How many records came after their day had closed, per account and day."""
    return spark.read.parquet(f"{folder}/late/data").groupBy("account", "date").agg(F.count(F.lit(1)).alias("records"))


CLOSED_DAYS_SQL = f"""
WITH d AS (
  SELECT *, DATE '1970-01-01' + CAST(epoch_us({POST_TIME_SQL}) // 86400000000 AS INTEGER) AS date FROM posts
),
c AS (SELECT *, CAST(date + 31 AS TIMESTAMP) AT TIME ZONE 'UTC' AS closed_at FROM d WHERE date IS NOT NULL),
latest AS (
  SELECT * FROM c WHERE scraped_at < closed_at AND closed_at <= (SELECT max(scraped_at) FROM posts)
  QUALIFY row_number() OVER (PARTITION BY ownerUsername, date, id ORDER BY scraped_at DESC, export_id DESC, pos DESC) = 1
)
SELECT ownerUsername AS account, date, closed_at, count(*) AS posts, avg(likesCount) AS avg_likes,
       avg(commentsCount) AS avg_comments, avg(likesCount + commentsCount) AS avg_engagement
FROM latest GROUP BY ALL"""
