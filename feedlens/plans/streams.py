"""Streaming jobs over the tables: each streams the table's files, runs to
the end of the available input (resuming from its checkpoint when run
again on the same folder) and returns the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import fresh_output_dir, job
from feedlens.sources.tables import table_path
from feedlens.streaming import posts as post_streams
from feedlens.streaming.closed_days import closed_days_stream
from feedlens.streaming.common import read_table_stream
from feedlens.streaming.exports import export_account_stream
from feedlens.streaming.search import source_mining_stream


def _posts(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    return read_table_stream(spark, table_path(spark, tables_dir, "posts"), max_files)


@job
def stream_caption_enrichment(spark, tables_dir, folder=None, max_files_per_trigger=None):
    folder = folder or fresh_output_dir(spark, "stream_caption_enrichment")
    return post_streams.enrich_stream(_posts(spark, tables_dir, max_files_per_trigger), folder)


@job
def stream_post_state(spark, tables_dir, folder=None, max_files_per_trigger=None):
    folder = folder or fresh_output_dir(spark, "stream_post_state")
    return post_streams.post_state_stream(_posts(spark, tables_dir, max_files_per_trigger), folder)


@job
def stream_hashtag_counts(spark, tables_dir, folder=None, max_files_per_trigger=None):
    folder = folder or fresh_output_dir(spark, "stream_hashtag_counts")
    return post_streams.hashtag_count_stream(_posts(spark, tables_dir, max_files_per_trigger), folder)


@job
def stream_daily_performance(spark, tables_dir, folder=None, max_files_per_trigger=None):
    folder = folder or fresh_output_dir(spark, "stream_daily_performance")
    return post_streams.daily_performance_stream(_posts(spark, tables_dir, max_files_per_trigger), folder)


@job
def stream_source_mining(spark, tables_dir, folder=None, max_files_per_trigger=None):
    folder = folder or fresh_output_dir(spark, "stream_source_mining")
    stream = read_table_stream(spark, table_path(spark, tables_dir, "search_results"), max_files_per_trigger)
    return source_mining_stream(stream, folder)


@job
def stream_export_accounts(spark, tables_dir, folder=None, max_files_per_trigger=None):
    folder = folder or fresh_output_dir(spark, "stream_export_accounts")
    stream = read_table_stream(spark, table_path(spark, tables_dir, "export_files"), max_files_per_trigger)
    return export_account_stream(stream, folder)


@job
def stream_closed_days(spark, tables_dir, folder=None, max_files_per_trigger=None):
    folder = folder or fresh_output_dir(spark, "stream_closed_days")
    return closed_days_stream(_posts(spark, tables_dir, max_files_per_trigger), folder)
