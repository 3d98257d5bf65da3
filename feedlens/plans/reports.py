"""Report jobs: per-account analysis reports, per-brand competitor reports
and writing both as text files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.current import current_post_measures
from feedlens.operators.mining import mined_hits
from feedlens.operators.reports import account_reports, brand_report_parts, report_posts
from feedlens.session import ensure_checkpoint_dir, fresh_output_dir, job
from feedlens.sinks.reports import write_reports as write_report_files
from feedlens.sources import read_accounts, read_brands, read_posts, read_search_results


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M UTC")


@job
def account_analysis_report(spark: SparkSession, tables_dir: str, generated_at: str | None = None) -> DataFrame:
    """(account, report). The current posts are checkpointed once to the
    shared checkpoint folder and every section reads that copy."""
    ensure_checkpoint_dir(spark)
    posts = read_posts(spark, tables_dir)
    cur = report_posts(current_post_measures(posts)).checkpoint(eager=True)
    return account_reports(cur, read_accounts(spark, tables_dir), posts, generated_at or _now())


@job
def brand_competitor_report(spark: SparkSession, tables_dir: str, generated_at: str | None = None) -> DataFrame:
    """(brand, part, report); the parts in order form each brand's report.
    The mined facts of the hits are checkpointed to the shared checkpoint
    folder once and every part reads that copy."""
    ensure_checkpoint_dir(spark)
    hits = mined_hits(read_search_results(spark, tables_dir))
    return brand_report_parts(hits, read_brands(spark, tables_dir), generated_at or _now())


@job
def write_reports(spark: SparkSession, tables_dir: str, folder: str | None = None,
                  generated_at: str | None = None) -> DataFrame:
    folder = folder or fresh_output_dir(spark, "reports")
    stamp = generated_at or _now()
    accounts = account_analysis_report(spark, tables_dir, stamp)
    brands = brand_competitor_report(spark, tables_dir, stamp)
    return write_report_files({"account": (accounts, "account"), "brand": (brands, "brand")}, folder)
