"""Streaming mining of search hits: every hit's facts appended once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import mining as mining_sql
from feedlens.operators.mining import hit_facts
from feedlens.streaming.common import append_to_files

MINED_COLUMNS = [
    "result_id", "brand", "instagram", "telegram", "followers",
    "content_types", "key_themes", "ugc_mentions", "promo_mechanics",
]


def mine_hits(hits: DataFrame) -> DataFrame:
    return hit_facts(hits.withColumn("text", F.coalesce(F.col("text"), F.lit("")))).select(*MINED_COLUMNS)


def source_mining_stream(stream: DataFrame, folder: str) -> DataFrame:
    return append_to_files(mine_hits(stream), folder)


# Reference SQL (DuckDB): every stored hit with its mined facts.
SOURCE_MINING_SQL = (
    "WITH hits AS (SELECT * REPLACE (coalesce(text, '') AS text) FROM search_results)\n"
    "SELECT result_id, brand,\n"
    "  coalesce(regexp_extract(text, '(?i)(?:@|instagram\\.com/)([A-Za-z0-9_.]+)', 1), '') AS instagram,\n"
    "  coalesce(regexp_extract(text, '(?i)(?:t\\.me/|@)([A-Za-z0-9_]+)', 1), '') AS telegram,\n"
    f"  {mining_sql.FOLLOWER_COUNT_SQL_EXPR} AS followers,\n"
    f"  {mining_sql.CONTENT_LABELS_SQL} AS content_types, {mining_sql.THEME_LABELS_SQL} AS key_themes,\n"
    f"  ({mining_sql.UGC_FLAG_SQL}) AS ugc_mentions, {mining_sql.PROMO_LABELS_SQL} AS promo_mechanics\n"
    "FROM hits"
)
