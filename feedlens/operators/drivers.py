"""What raises or lowers engagement, with the other properties of a post and its
account held equal."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import CAPTION_TOPIC_RULES
from feedlens.operators.current import current_posts, with_post_measures

LONG_TEXT = 1_000
RIDGE = 1.0


def _flagged(posts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Current posts with 0 or 1 for each property that is weighed, and the names of
    these. Captions are read before the latest record is picked, so they are not
    shuffled, and searched for topics once."""
    flags = {
        "carousel": F.col("is_carousel"),
        "video_post": F.col("type") == "Video",
        "sponsored": F.col("isSponsored"),
        "tagged": F.exists("hashtags", lambda tag: tag.isNotNull()),
        "question": F.col("caption").contains("?"),
        "long_text": F.col("caption_length") > LONG_TEXT,
    }
    topics = {f"topic_{label}": F.array_contains("topics", label) for label, _ in CAPTION_TOPIC_RULES}

    def numbers(columns: dict[str, Column]) -> list[Column]:
        return [F.coalesce(flag, F.lit(False)).cast("int").alias(name) for name, flag in columns.items()]

    records = with_post_measures(posts).select(
        "id", "scraped_at", "export_id", "pos", "account", "engagement", "topics", *numbers(flags)
    )
    return current_posts(records).select("account", "engagement", *flags, *numbers(topics)), [*flags, *topics]


def engagement_drivers(posts: DataFrame) -> DataFrame:
    """The effect of each property on the logarithm of engagement: a ridge regression
    with a free constant per account. `change` is the effect in percent.

    Posts of an account with the same properties are alike but for their engagement, so
    they are folded first. Taking each account's means out of the sums stands for its
    constant. What reaches the driver is one row, the sums of the normal equations."""
    current, names = _flagged(posts)
    pairs = list(combinations_with_replacement(names, 2))
    alike = current.filter("engagement >= 0").groupBy("account", *names).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log1p("engagement")).alias("level")
    )
    accounts = alike.groupBy("account").agg(
        F.sum("n").alias("n"),
        F.sum("level").alias("level"),
        *[F.sum(F.col("level") * F.col(a)).alias(f"level_{a}") for a in names],
        *[F.sum(F.col("n") * F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs],
    )

    def having(name: str) -> Column:
        return F.col(f"{name}_{name}")

    sums = accounts.agg(
        *[F.sum(having(a)).alias(f"posts_{a}") for a in names],
        *[F.sum(F.col(f"level_{a}") - having(a) * F.col("level") / F.col("n")).alias(f"level_{a}") for a in names],
        *[F.sum(F.col(f"{a}_{b}") - having(a) * having(b) / F.col("n")).alias(f"{a}_{b}") for a, b in pairs],
    ).first()
    shared = np.zeros((len(names), len(names)))
    for a, b in pairs:
        i, j = names.index(a), names.index(b)
        shared[i, j] = shared[j, i] = sums[f"{a}_{b}"] or 0.0
    effects = np.linalg.solve(shared + RIDGE * np.eye(len(names)), [sums[f"level_{a}"] or 0.0 for a in names])
    rows = [(a, sums[f"posts_{a}"] or 0, float(e), float(100 * np.expm1(e))) for a, e in zip(names, effects)]
    return posts.sparkSession.createDataFrame(rows, "driver string, posts bigint, effect double, change double")
