"""Caption aggregates per account: length statistics, script mix, engagement
by length bucket and by caption topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import length_bucket, round_half_even, utc_date
from feedlens.functions.metrics import LENGTH_BUCKETS
from feedlens.functions.text import CAPTION_TOPIC_RULES
from feedlens.operators.current import CURRENT_POSTS_SQL
from feedlens.operators.posts import LENGTH_BUCKET_CASE_SQL

def caption_length_stats(cur: DataFrame) -> DataFrame:
    """Mean (whole number) and extremes of caption length; NULL captions are left out."""
    return cur.groupBy("account").agg(
        round_half_even(F.avg("caption_length"), 0).alias("avg_length"),
        F.max("caption_length").alias("max_length"),
        F.min("caption_length").alias("min_length"),
    )


def language_mix(cur: DataFrame) -> DataFrame:
    return cur.groupBy("account", "language").agg(F.count(F.lit(1)).alias("posts"))


def length_bucket_engagement(cur: DataFrame) -> DataFrame:
    """Mean engagement per caption length bucket; all four buckets are listed
    for every account, NULL where the bucket is empty. One pass with
    conditional averages, then an unpivot: no join, no extra shuffle."""
    bucket = length_bucket("caption_length")
    aggs = [F.avg(F.when(bucket == label, F.col("engagement"))).alias(label) for label, _, _ in LENGTH_BUCKETS]
    wide = cur.groupBy("account").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(label).alias("length_bucket"), F.col(f"`{label}`").alias("avg_engagement"))
                      for label, _, _ in LENGTH_BUCKETS])
    return wide.select("account", F.inline(pairs))


def caption_tag_engagement_lift(cur: DataFrame) -> DataFrame:
    """Per account and caption topic: posts carrying it, mean engagement with
    and without it, and the difference. One aggregation for all topics."""
    aggs = []
    labels = [label for label, _ in CAPTION_TOPIC_RULES]
    for i, label in enumerate(labels):
        has = F.array_contains("topics", label)
        aggs += [
            F.count_if(has).alias(f"n{i}"),
            F.avg(F.when(has, F.col("engagement"))).alias(f"w{i}"),
            F.avg(F.when(~has, F.col("engagement"))).alias(f"o{i}"),
        ]
    wide = cur.groupBy("account").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                F.col(f"n{i}").alias("posts_with"),
                F.col(f"w{i}").alias("avg_with"),
                F.col(f"o{i}").alias("avg_without"),
                (F.col(f"w{i}") - F.col(f"o{i}")).alias("lift"),
            )
            for i, label in enumerate(labels)
        ]
    )
    return wide.select("account", F.inline(rows))


def caption_topic_trend(cur: DataFrame) -> DataFrame:
    """Per account, UTC month of posting and caption topic: posts of the
    month, posts whose caption carries the topic and their share in percent.
    Posts without a time are left out. One aggregation for all topics."""
    timed = cur.filter(F.col("post_time").isNotNull())
    labels = [label for label, _ in CAPTION_TOPIC_RULES]
    wide = timed.groupBy("account", F.trunc(utc_date("post_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count_if(F.array_contains("topics", label)).alias(f"n{i}") for i, label in enumerate(labels)],
    )
    rows = F.array(*[
        F.struct(F.lit(label).alias("topic"), F.col(f"n{i}").alias("posts_with")) for i, label in enumerate(labels)
    ])
    return wide.select("account", "month", F.inline(rows), "posts").withColumn(
        "share_pct", F.col("posts_with") / F.col("posts") * 100
    )


def caption_length_trend(cur: DataFrame) -> DataFrame:
    """Per account and UTC month of posting: posts with a caption, their mean
    length in code points (unrounded) and the share in percent of those
    posts in each length bucket (captions of length 0 or over the last bucket
    count in the total but in no bucket). One aggregation."""
    timed = cur.filter(F.col("post_time").isNotNull() & F.col("caption_length").isNotNull())
    bucket = length_bucket("caption_length")
    n = F.count(F.lit(1))
    shares = [(F.count_if(bucket == label) / n * 100).alias(f"{label.lower().replace(' ', '_')}_pct")
              for label, _, _ in LENGTH_BUCKETS]
    return timed.groupBy("account", F.trunc(utc_date("post_time"), "month").alias("month")).agg(
        n.alias("posts"), F.avg("caption_length").alias("avg_length"), *shares
    )


def caption_key(caption: F.Column | str = "caption") -> F.Column:
    """A caption compared loosely: lower-cased, every whitespace run made one
    space, no leading or trailing space."""
    c = F.col(caption) if isinstance(caption, str) else caption
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def repost_detection(cur: DataFrame) -> DataFrame:
    """Captions posted by more than one account, compared by `caption_key`
    (empty captions left out): accounts and posts carrying it, and the first
    post (earliest post time, posts without a time last, then id) with its
    account. Posts are first reduced per (caption, account), so a caption
    shared by a huge number of posts is combined map-side."""
    first = F.struct(
        F.col("post_time").isNull().alias("no_time"), F.col("post_time").alias("t"),
        F.col("id").alias("id"), F.col("account").alias("account"),
    )
    keyed = cur.select("account", "id", "post_time", caption_key("caption").alias("caption_key")).filter(
        F.col("caption_key") != ""
    )
    per_account = keyed.groupBy("caption_key", "account").agg(F.count(F.lit(1)).alias("posts"), F.min(first).alias("first"))
    shared = per_account.groupBy("caption_key").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("posts").alias("posts"), F.min("first").alias("first")
    ).filter(F.col("accounts") > 1)
    return shared.select(
        "caption_key", "accounts", "posts",
        F.col("first.account").alias("first_account"), F.col("first.id").alias("first_post_id"),
        F.col("first.t").alias("first_post_time"),
    )


_WITH = "WITH " + CURRENT_POSTS_SQL

CAPTION_LENGTH_STATS_SQL = _WITH + """
SELECT account, CAST(printf('%.0f', avg(caption_length)) AS DOUBLE) AS avg_length,
       max(caption_length) AS max_length, min(caption_length) AS min_length
FROM cp GROUP BY account"""

LANGUAGE_MIX_SQL = _WITH + """,
counts AS (
  SELECT account, caption,
         length(regexp_replace(coalesce(caption, ''), '[^а-яА-ЯёЁ]', '', 'g')) AS cyr,
         length(regexp_replace(coalesce(caption, ''), '[^a-zA-Z]', '', 'g')) AS lat
  FROM cp)
SELECT account,
       CASE WHEN caption IS NULL OR caption = '' THEN 'unknown'
            WHEN cyr > lat THEN 'russian/uzbek_cyrillic'
            WHEN cyr < lat THEN 'uzbek_latin/english'
            ELSE 'mixed' END AS language,
       count(*) AS posts
FROM counts GROUP BY ALL"""

LENGTH_BUCKET_ENGAGEMENT_SQL = _WITH + f""",
b AS (SELECT account, engagement, {LENGTH_BUCKET_CASE_SQL} AS length_bucket FROM cp),
names AS (SELECT * FROM (VALUES ('Short'), ('Medium'), ('Long'), ('Very Long')) v(length_bucket)),
grid AS (SELECT DISTINCT account, names.length_bucket FROM cp, names)
SELECT g.account, g.length_bucket, avg(b.engagement) AS avg_engagement
FROM grid g LEFT JOIN b ON b.account = g.account AND b.length_bucket = g.length_bucket
GROUP BY g.account, g.length_bucket"""

TOPIC_CASES_SQL = ",\n".join(
    "  ({has}) AS t_{label}".format(
        label=label,
        has=" OR ".join(f"contains(lower(coalesce(caption, '')), '{kw}')" for kw in kws),
    )
    for label, kws in CAPTION_TOPIC_RULES
)
_TOPIC_ROWS = "\nUNION ALL\n".join(
    f"""SELECT account, '{label}' AS label, count(*) FILTER (WHERE t_{label}) AS posts_with,
       avg(engagement) FILTER (WHERE t_{label}) AS avg_with,
       avg(engagement) FILTER (WHERE NOT t_{label}) AS avg_without,
       (avg(engagement) FILTER (WHERE t_{label})) - (avg(engagement) FILTER (WHERE NOT t_{label})) AS lift
FROM f GROUP BY account"""
    for label, _ in CAPTION_TOPIC_RULES
)
CAPTION_TAG_ENGAGEMENT_LIFT_SQL = _WITH + f""",
f AS (SELECT account, engagement,
{TOPIC_CASES_SQL}
  FROM cp)
{_TOPIC_ROWS}"""

CAPTION_TOPIC_TREND_SQL = _WITH + """,
f AS (SELECT account, CAST(date_trunc('month', date) AS DATE) AS month,
""" + TOPIC_CASES_SQL + """
  FROM cpt WHERE post_time IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"""SELECT account, month, '{label}' AS topic, count(*) FILTER (WHERE t_{label}) AS posts_with, count(*) AS posts,
       count(*) FILTER (WHERE t_{label}) / count(*) * 100 AS share_pct
FROM f GROUP BY account, month"""
    for label, _ in CAPTION_TOPIC_RULES
)

REPOST_DETECTION_SQL = _WITH + r""",
k AS (SELECT account, id, post_time, trim(regexp_replace(lower(caption), '\s+', ' ', 'g')) AS caption_key FROM cp),
f AS (SELECT * FROM k WHERE caption_key <> ''
      QUALIFY row_number() OVER (PARTITION BY caption_key ORDER BY post_time IS NULL, post_time, id, account) = 1)
SELECT k.caption_key, count(DISTINCT k.account) AS accounts, count(*) AS posts,
       any_value(f.account) AS first_account, any_value(f.id) AS first_post_id, any_value(f.post_time) AS first_post_time
FROM k JOIN f USING (caption_key)
WHERE k.caption_key <> ''
GROUP BY k.caption_key
HAVING count(DISTINCT k.account) > 1"""

CAPTION_LENGTH_TREND_SQL = _WITH + f""",
b AS (SELECT account, CAST(date_trunc('month', date) AS DATE) AS month, caption_length,
             {LENGTH_BUCKET_CASE_SQL} AS bucket
      FROM cpt WHERE post_time IS NOT NULL AND caption_length IS NOT NULL)
SELECT account, month, count(*) AS posts, avg(caption_length) AS avg_length,
       count(*) FILTER (WHERE bucket = 'Short') / count(*) * 100 AS short_pct,
       count(*) FILTER (WHERE bucket = 'Medium') / count(*) * 100 AS medium_pct,
       count(*) FILTER (WHERE bucket = 'Long') / count(*) * 100 AS long_pct,
       count(*) FILTER (WHERE bucket = 'Very Long') / count(*) * 100 AS very_long_pct
FROM b GROUP BY account, month"""
