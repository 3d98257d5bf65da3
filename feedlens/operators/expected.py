"""What engagement a post could be expected to get, learned from earlier posts.

The prediction is made on the logarithm of engagement, in two steps: the
account's usual level, drawn towards the overall level where it has few
posts, and a ridge regression of what remains on format, text and timing.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import caption_language, length_bucket, utc_hour, weekday_name

PREDICTED_FROM = "2025-01-01T00:00:00Z"
# An account's level counts as if it had this many more posts at the overall level.
PRIOR_POSTS = 3
RIDGE = 0.1
TRAITS = ["type", "is_carousel", "length_bucket", "language", "hour", "day_of_week", "tags"]
HASHED_TRAITS = 256


def expected_engagement(cur: DataFrame, since: str = PREDICTED_FROM) -> DataFrame:
    """Engagement of every current post from `since` on beside the expected
    one, and their ratio. Only posts before `since` are learned from; without
    any, `expected` and `lift` are NULL. The traits are checkpointed, as the
    fit passes over them several times."""
    traits = cur.filter((F.col("engagement") >= 0) & F.col("post_time").isNotNull()).select(
        "id", "account", "engagement", F.log1p("engagement").alias("_level"),
        (F.col("post_time") < F.lit(since).cast("timestamp")).alias("_past"),
        "type", F.col("is_carousel").cast("string").alias("is_carousel"),
        length_bucket("caption_length").alias("length_bucket"), caption_language("caption").alias("language"),
        utc_hour("post_time").cast("string").alias("hour"), weekday_name("post_time").alias("day_of_week"),
        F.least("hashtag_count", F.lit(10)).cast("string").alias("tags"),
    ).checkpoint()
    past, recent = traits.filter("_past"), traits.filter(~F.col("_past"))
    overall = past.agg(F.avg("_level")).first()[0]
    if overall is None:
        unknown = F.lit(None).cast("double")
        return recent.select("id", "account", "engagement", unknown.alias("expected"), unknown.alias("lift"))
    usual = past.groupBy("account").agg(
        ((F.sum("_level") + PRIOR_POSTS * overall) / (F.count(F.lit(1)) + PRIOR_POSTS)).alias("_usual")
    )

    def with_usual(posts: DataFrame) -> DataFrame:
        known = posts.join(usual, "account", "left").withColumn("_usual", F.coalesce("_usual", F.lit(overall)))
        return hasher.transform(known)

    hasher = FeatureHasher(inputCols=TRAITS, outputCol="_traits", numFeatures=HASHED_TRAITS)
    rest = LinearRegression(featuresCol="_traits", labelCol="_rest", predictionCol="_shift", regParam=RIDGE)
    model = rest.fit(with_usual(past).withColumn("_rest", F.col("_level") - F.col("_usual")))
    expected = F.greatest(F.expm1(F.col("_usual") + F.col("_shift")), F.lit(0.0))
    return model.transform(with_usual(recent)).withColumn("expected", expected).select(
        "id", "account", "engagement", "expected", ((F.col("engagement") + 1) / (F.col("expected") + 1)).alias("lift")
    )
