"""Distinct hashtags over any range of months, from stored monthly summaries.

A summary is a sketch of the set of hashtags an account used in a month: a few
kilobytes, whatever the number of posts. Sketches can be merged, so the distinct
tags of a quarter or a year are counted without reading posts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import parse_post_time, utc_date

RANGES = [1, 3, 12]  # months
SKETCH_SIZE = 12  # log2 of the number of buckets: a standard error of 1.6%


def monthly_tag_sketches(posts: DataFrame) -> DataFrame:
    """One row per account and UTC month with a post: `tags`, the sketch of its
    hashtags. All records count; stored copies change nothing."""
    month = F.trunc(utc_date(parse_post_time("timestamp")), "month")
    used = posts.select(F.col("ownerUsername").alias("account"), month.alias("month"), F.explode_outer("hashtags").alias("tag"))
    return used.filter(F.col("month").isNotNull()).groupBy("account", "month").agg(
        F.hll_sketch_agg("tag", F.lit(SKETCH_SIZE)).alias("tags")
    )


def distinct_tags(sketches: DataFrame, ranges: Sequence[int] = RANGES) -> DataFrame:
    """About how many distinct tags each account used in the last `months`
    months up to `month`, for every calendar month from its first to its last.

    A month's sketch is sent to each of the ranges that contain it."""
    spans = sketches.groupBy("account").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    sizes = F.explode(F.array(*[F.lit(n) for n in ranges])).alias("months")
    every = F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month")
    calendar = spans.select("account", every, F.lit(None).cast("binary").alias("tags")).select("account", "month", sizes, "tags")
    later = F.explode(F.sequence(F.lit(0), F.col("months") - 1))
    parts = (
        sketches.select("account", "month", "tags", sizes)
        .withColumn("_later", later)
        .withColumn("month", F.add_months("month", F.col("_later")))
        .join(spans.select("account", "_last"), "account")
        .filter(F.col("month") <= F.col("_last"))
    )
    merged = calendar.unionByName(parts.select(*calendar.columns)).groupBy("account", "month", "months").agg(
        F.hll_union_agg("tags").alias("tags")
    )
    return merged.select("account", "month", "months", F.coalesce(F.hll_sketch_estimate("tags"), F.lit(0)).cast("bigint").alias("tags"))
