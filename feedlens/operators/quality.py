"""Record validation: report every broken schema rule of the post records so
bad records can be quarantined before curation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import parse_post_time
from feedlens.operators.current import latest_per_key

# Rule names, in the order they are checked.
RULES = ["bad_timestamp", "missing_type", "missing_counts", "negative_counts", "duplicate_record"]


def record_copies(posts: DataFrame) -> DataFrame:
    """One row per stored record (export_id, pos) with its number of copies.
    Copies are identical, so any copy's values stand for the record. The
    aggregation is partial, so even a record stored a huge number of times
    is reduced on the map side."""
    cols = [c for c in posts.columns if c not in ("export_id", "pos")]
    return posts.groupBy("export_id", "pos").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in cols]
    )


def rule_flags(records: DataFrame) -> DataFrame:
    likes, comments = F.col("likesCount"), F.col("commentsCount")
    return records.withColumns(
        {
            "bad_timestamp": parse_post_time("timestamp").isNull(),
            "missing_type": F.col("type").isNull(),
            "missing_counts": likes.isNull() | comments.isNull(),
            "negative_counts": F.coalesce(likes < 0, F.lit(False)) | F.coalesce(comments < 0, F.lit(False)),
        }
    )


def violations(flagged: DataFrame) -> DataFrame:
    """(export_id, pos, rule, id) for every broken rule of flagged records;
    'duplicate_record' once for each extra stored copy."""
    broken = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES[:-1]]))
    extra = F.array_repeat(F.lit("duplicate_record"), (F.col("_copies") - 1).cast("int"))
    return flagged.select("export_id", "pos", "id", F.explode(F.concat(broken, extra)).alias("rule")).select(
        "export_id", "pos", "rule", "id"
    )


def validate_post_records(posts: DataFrame) -> DataFrame:
    """One row per record and broken rule, from the few columns the rules read."""
    slim = posts.select("export_id", "pos", "id", "timestamp", "type", "likesCount", "commentsCount")
    return violations(rule_flags(record_copies(slim)))


def clean_records(posts: DataFrame) -> DataFrame:
    """One copy of every record breaking no rule other than being stored
    twice. Bad records are filtered out before the shuffle."""
    ok = ~(F.col("bad_timestamp") | F.col("missing_type") | F.col("missing_counts") | F.col("negative_counts"))
    good = rule_flags(posts).filter(ok).select(*posts.columns)
    return latest_per_key(good, ["export_id", "pos"], [F.col("id").asc()])


VALIDATE_POST_RECORDS_SQL = r"""
WITH r AS (
  SELECT export_id, pos, any_value(id) AS id, any_value(timestamp) AS ts, any_value(type) AS type,
         any_value(likesCount) AS likes, any_value(commentsCount) AS comments, count(*) AS copies
  FROM posts GROUP BY export_id, pos
),
v AS (
  SELECT export_id, pos, 'bad_timestamp' AS rule, id FROM r
  WHERE NOT coalesce(regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                     AND TRY_CAST(ts AS TIMESTAMPTZ) IS NOT NULL, false)
  UNION ALL SELECT export_id, pos, 'missing_type', id FROM r WHERE type IS NULL
  UNION ALL SELECT export_id, pos, 'missing_counts', id FROM r WHERE likes IS NULL OR comments IS NULL
  UNION ALL SELECT export_id, pos, 'negative_counts', id FROM r WHERE likes < 0 OR comments < 0
  UNION ALL SELECT export_id, pos, 'duplicate_record', id FROM r, range(1, copies) t(i)
)
SELECT * FROM v"""
