"""Sets of hashtags that posts combine more often than chance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import ensure_checkpoint_dir

LEAST_POSTS = 10
LEAST_SHARE = Fraction(1, 100)


def _with_lift(sets: DataFrame, single: dict[str, int], total: int) -> DataFrame:
    """Sets whose lift is above 1. The products of counts outgrow 64 bits, so
    they are compared as Python's whole numbers."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lifts = []
            for tags, posts in zip(batch["tags"].to_pylist(), batch["posts"].to_pylist()):
                lifts.append(Fraction(posts * total ** (len(tags) - 1), math.prod(single[t] for t in tags)))
            kept = pa.array([lift > 1 for lift in lifts], pa.bool_())
            yield batch.append_column("lift", pa.array([float(x) for x in lifts], pa.float64())).filter(kept)

    return sets.mapInArrow(compare, "tags array<string>, posts bigint, lift double")


def hashtags_used_together(cur: DataFrame, least_posts: int = LEAST_POSTS, least_share: Fraction = LEAST_SHARE) -> DataFrame:
    """Sets of two or more tags that at least `least_posts` posts and
    `least_share` of all tagged posts carry together, if that is more often than
    their single shares suggest (lift above 1), with the mean engagement of
    these posts.

    Frequent sets come from FP-growth. For their engagement, posts are folded by
    the frequent tags they carry, and each fold meets the sets whose rarest tag
    it has."""
    spark = cur.sparkSession
    ensure_checkpoint_dir(spark)
    tags = F.array_distinct(F.array_compact("hashtags"))
    tagged = cur.select(tags.alias("tags"), "engagement").filter(F.size("tags") > 0).checkpoint()
    total = tagged.count()
    least = max(least_posts, math.ceil(least_share * total))
    if total < least:
        return spark.createDataFrame([], "tags array<string>, posts bigint, lift double, avg_engagement double")
    # FP-growth rounds its share up to whole posts; half a post less is safe from rounding errors.
    found = FPGrowth(itemsCol="tags", minSupport=(least - 0.5) / total).fit(tagged).freqItemsets.checkpoint()
    # Each of these tags is in at least `least_share` of the posts, so they are few at any size.
    single = {r["items"][0]: r["freq"] for r in found.filter(F.size("items") == 1).collect()}
    rarest_first = F.array(*[F.lit(t) for t in sorted(single, key=lambda t: (single[t], t))]).cast("array<string>")

    together = found.filter(F.size("items") > 1).select(F.array_sort("items").alias("tags"), F.col("freq").alias("posts"))
    sets = _with_lift(together, single, total).withColumn("_rarest", F.get(F.array_intersect(rarest_first, "tags"), F.lit(0)))
    folds = tagged.groupBy(F.array_intersect(rarest_first, "tags").alias("held")).agg(
        F.sum("engagement").alias("sum"), F.count("engagement").alias("known")
    )
    held = folds.select("held", "sum", "known", F.explode("held").alias("_rarest"))
    engagement = (
        held.join(sets, "_rarest")
        .filter(F.size(F.array_except("tags", "held")) == 0)
        .groupBy("tags", "posts", "lift")
        .agg(F.try_divide(F.sum("sum"), F.sum("known")).alias("avg_engagement"))
    )
    return engagement.select("tags", "posts", "lift", "avg_engagement")
