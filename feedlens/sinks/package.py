"""The analysis package: every export of the current posts under one
folder, with a manifest of datasets and row counts written last.

The current posts are computed once and cached for all writes. Each
dataset is read back to count its rows. Any failed write raises before the
manifest exists, so a folder without a manifest is never a complete
package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlens.operators import posts as post_ops
from feedlens.sinks.files import (
    detailed_tables,
    read_csv,
    read_json_lines,
    write_csv,
    write_json_lines,
    write_parquet,
)
from feedlens.sinks.tables import publish_relational_tables

MANIFEST = "_manifest"


def write_analysis_package(cur: DataFrame, folder: str, database: str = "feedlens_package") -> DataFrame:
    spark = cur.sparkSession
    cached = cur.persist()
    rows = []
    try:
        archive = cached.drop("account", "engagement", "post_time", "caption_length", "hashtag_count", "is_carousel")
        write_json_lines(archive, f"{folder}/archive")
        rows.append(("archive", "json", read_json_lines(spark, f"{folder}/archive", archive.schema).count()))

        flat = post_ops.flat_post_metrics(cached)
        write_csv(flat, f"{folder}/flat")
        rows.append(("flat", "csv", read_csv(spark, f"{folder}/flat", flat.schema).count()))

        for name, df in detailed_tables(cached).items():
            write_csv(df, f"{folder}/{name}")
            rows.append((name, "csv", read_csv(spark, f"{folder}/{name}", df.schema).count()))

        write_parquet(post_ops.enriched_posts(cached), f"{folder}/enriched")
        rows.append(("enriched", "parquet", spark.read.parquet(f"{folder}/enriched").count()))

        published = publish_relational_tables(cached, f"{folder}/tables", database)
        posts_rows = published.filter("object = 'posts'").first()["rows"]
        rows.append(("tables", "sql", posts_rows))
    finally:
        cached.unpersist()
    manifest = spark.createDataFrame(rows, "dataset string, format string, rows bigint")
    manifest.coalesce(1).write.json(f"{folder}/{MANIFEST}")
    return spark.read.schema(manifest.schema).json(f"{folder}/{MANIFEST}")


PACKAGE_MANIFEST_SQL = """
WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, export_id DESC, pos DESC) = 1
)
SELECT 'archive' AS dataset, 'json' AS format, count(*) AS rows FROM cur
UNION ALL SELECT 'flat', 'csv', count(*) FROM cur
UNION ALL SELECT 'posts', 'csv', count(*) FROM cur
UNION ALL SELECT 'hashtags', 'csv', CAST(coalesce(sum(len(hashtags)), 0) AS BIGINT) FROM cur
UNION ALL SELECT 'comments', 'csv', CAST(coalesce(sum(len(latestComments)), 0) AS BIGINT) FROM cur
UNION ALL SELECT 'enriched', 'parquet', count(*) FROM cur
UNION ALL SELECT 'tables', 'sql', count(*) FROM cur"""
