"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table. A table stored as one file is
    streamed from its folder with a file-name filter. New files dropped into
    the folder are picked up by later triggers."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
    if files and files[0]["path"].rstrip("/").endswith(path.split("://")[-1].rstrip("/")):  # the table is this one file
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_files(rows: DataFrame, folder: str) -> DataFrame:
    """Append a stream's rows to `folder`/data and return all rows written so
    far; the file sink's log makes each appear once across restarts."""
    run_to_completion(
        rows.writeStream.format("parquet")
        .option("path", f"{folder}/data")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return rows.sparkSession.read.parquet(f"{folder}/data")


def follow_posts(records: DataFrame, folder: str, columns: Sequence[str], **figures: Column) -> DataFrame:
    """Read a stream of post records to its end and return the posts known so far:
    `columns` of each post's latest record, and `figures` aggregated over all its
    records.

    Spark's state store holds one entry per post, so records may arrive in any
    order. Every micro-batch stores the posts that it touched in its own folder,
    which it overwrites when it is repeated after a failure."""
    latest = F.max_by(F.struct(*columns), F.struct("scraped_at", "export_id", "pos"))
    posts = records.groupBy("id").agg(latest.alias("record"), *[c.alias(name) for name, c in figures.items()])

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/posts/batch={batch_id}")

    run_to_completion(
        posts.writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    return followed_posts(records.sparkSession, folder)


def followed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every post as the last micro-batch that touched it left it."""
    stored = spark.read.parquet(f"{folder}/posts")
    figures = [c for c in stored.columns if c not in ("id", "record", "batch")]
    newest = F.max_by(F.struct("record", *figures), "batch").alias("post")
    return stored.groupBy("id").agg(newest).select("id", "post.record.*", *[f"post.{c}" for c in figures])
