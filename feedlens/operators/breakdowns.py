"""Pivot tables of each account's posts by any one or two of their features."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import length_bucket, month_name, utc_hour, weekday_name
from feedlens.operators.current import CURRENT_POSTS_SQL
from feedlens.operators.posts import CAPTION_LANGUAGE_SQL, LENGTH_BUCKET_CASE_SQL


def post_features(cur: DataFrame) -> DataFrame:
    """The features of every post as text, in the order breakdowns use."""
    return cur.select(
        "account", "engagement", "type", "language",
        length_bucket("caption_length").alias("length_bucket"),
        weekday_name("post_time").alias("day_of_week"),
        utc_hour("post_time").cast("string").alias("hour"),
        month_name("post_time").alias("month"),
    )


def breakdowns(rows: DataFrame, features: list[str], most: int = 2) -> DataFrame:
    """Posts and mean engagement per account, in total and by every choice of up
    to `most` of `features`, from one pass and one shuffle (grouping sets). A
    post with NULL in a feature is left out of that feature's groups only.

    `used` lists the features of a group with their values, in order."""
    sets = [["account", *chosen] for n in range(most + 1) for chosen in combinations(features, n)]
    groups = rows.groupingSets(sets, "account", *features).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("engagement").alias("avg_engagement"),
        *[F.grouping(f).alias(f"_without_{f}") for f in features],
    )
    used = F.array_compact(F.array(*[
        F.when(F.col(f"_without_{f}") == 0, F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))) for f in features
    ]))
    listed = groups.select("account", used.alias("used"), "posts", "avg_engagement")
    return listed.filter(F.forall("used", lambda u: u["value"].isNotNull()))


def account_breakdowns(cur: DataFrame) -> DataFrame:
    """Every account in total, by each feature and by each pair of features."""
    rows = post_features(cur)
    first, second = F.get("used", F.lit(0)), F.get("used", F.lit(1))
    return breakdowns(rows, rows.columns[2:]).select(
        "account",
        first["feature"].alias("row_feature"), first["value"].alias("row_value"),
        second["feature"].alias("column_feature"), second["value"].alias("column_value"),
        "posts", "avg_engagement",
    )


ACCOUNT_BREAKDOWNS_SQL = "WITH " + CURRENT_POSTS_SQL + f""",
lang AS (SELECT id, language FROM ({CAPTION_LANGUAGE_SQL})),
f AS (SELECT cpt.id, account, engagement, unnest([
        {{'no': 1, 'feature': 'type', 'value': type}},
        {{'no': 2, 'feature': 'language', 'value': language}},
        {{'no': 3, 'feature': 'length_bucket', 'value': {LENGTH_BUCKET_CASE_SQL}}},
        {{'no': 4, 'feature': 'day_of_week', 'value': dayname(date)}},
        {{'no': 5, 'feature': 'hour', 'value': CAST(hour AS VARCHAR)}},
        {{'no': 6, 'feature': 'month', 'value': monthname(date)}}]) AS x
      FROM cpt JOIN lang USING (id)),
g AS (SELECT * FROM f WHERE x.value IS NOT NULL)
SELECT account, NULL AS row_feature, NULL AS row_value, NULL AS column_feature, NULL AS column_value,
       count(*) AS posts, avg(engagement) AS avg_engagement FROM cpt GROUP BY account
UNION ALL
SELECT account, x.feature, x.value, NULL, NULL, count(*), avg(engagement) FROM g GROUP BY ALL
UNION ALL
SELECT a.account, a.x.feature, a.x.value, b.x.feature, b.x.value, count(*), avg(a.engagement)
FROM g a JOIN g b ON a.id = b.id AND a.x.no < b.x.no GROUP BY ALL"""
