"""Jobs without reference SQL, checked against brute-force Python over the
same rows, exact round trips or their stated error bounds."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlens.operators.ranking import number_rows, previous_row
from feedlens.plans import mining as mining_jobs
from feedlens.plans import reports as report_jobs
from feedlens.sinks.reports import read_reports

ROLE_WORDS = re.compile(r"(?:блогер|blogger|influencer|амбассадор)\s+([А-Яа-я\s]+)", re.IGNORECASE)


def table(data_dir, scale, name):
    return pq.read_table(f"{data_dir}/{scale}/{name}.parquet").to_pylist()


def unique_hits_py(rows):
    best = {}
    for r in rows:
        k = (r["query_id"], r["pos"])
        if k not in best or r["result_id"] < best[k]["result_id"]:
            best[k] = r
    return list(best.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_influencers_match_python_regex(spark, data_dir, scale):
    hits = unique_hits_py(table(data_dir, scale, "search_results"))
    expected = {h["result_id"]: sorted(set(ROLE_WORDS.findall(h["text"] or ""))) for h in hits}
    got = {r["result_id"]: list(r["influencers"]) for r in mining_jobs.influencer_mentions(spark, f"{data_dir}/{scale}").collect()}
    assert got == expected
    assert any(v for v in expected.values())


def test_source_profiles_number_hits_per_brand(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    hits = unique_hits_py(table(data_dir, "odd", "search_results"))
    order = {}
    for brand in {h["brand"] for h in hits}:
        ranked = sorted((h for h in hits if h["brand"] == brand), key=lambda h: (h["fetched_at"], h["query_id"], h["pos"]))
        order.update({h["result_id"]: (brand, i + 1) for i, h in enumerate(ranked)})
    profiles = mining_jobs.source_profiles(spark, tables_dir)
    rows = profiles.collect()
    assert {r["result_id"]: (r["brand"], r["source_no"]) for r in rows} == order
    text = {h["result_id"]: h["text"] or "" for h in hits}
    assert all(r["snippet"] == text[r["result_id"]][:300] + "..." for r in rows)
    single = {r["result_id"]: r["followers"] for r in mining_jobs.follower_counts(spark, tables_dir).collect()}
    assert {r["result_id"]: r["followers"] for r in rows} == single


def test_number_rows_splits_a_hot_key(spark):
    # One key holds most rows; numbering must still be dense and ordered.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("key"),
        ((F.col("id") * 7919) % 5000).alias("v"),
    )
    got = number_rows(df, ["key"], [F.col("v").asc()], "n", partitions=6).collect()
    expected = {}
    for key in {r["key"] for r in got}:
        vals = sorted(r["v"] for r in got if r["key"] == key)
        expected.update({(key, v): i + 1 for i, v in enumerate(vals)})
    assert {(r["key"], r["v"]): r["n"] for r in got} == expected


def test_previous_row_across_partitions(spark):
    # A hot key spread over many range partitions, with repeated order values.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 5 < 4, F.lit("hot")).otherwise(F.lit("cold")).alias("key"),
        ((F.col("id") * 37) % 1000).alias("t"),
        F.col("id").alias("tie"),
    )
    got = previous_row(df, ["key"], ["t", "tie"], "tie", "prev", partitions=7).collect()
    expected = {}
    for key in ("hot", "cold"):
        rows = sorted((r["t"], r["tie"]) for r in got if r["key"] == key)
        expected.update({(key, tie): (rows[i - 1][1] if i else None) for i, (_, tie) in enumerate(rows)})
    assert {(r["key"], r["tie"]): r["prev"] for r in got} == expected


def test_account_reports_do_not_depend_on_partitioning(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    first = {r["account"]: r["report"] for r in report_jobs.account_analysis_report(spark, tables_dir, "T").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {r["account"]: r["report"] for r in report_jobs.account_analysis_report(spark, tables_dir, "T").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
    sample = next(iter(first.values()))
    for heading in ("## Summary", "## Engagement", "### Top posts", "## Content", "## Hashtags", "## Comments", "## Headline figures"):
        assert heading in sample


def test_brand_report_parts_hold_every_hit(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    parts = report_jobs.brand_competitor_report(spark, tables_dir, "T").collect()
    hits = unique_hits_py(table(data_dir, "sf0.001", "search_results"))
    for brand in {h["brand"] for h in hits}:
        text = "\n".join(r["report"] for r in sorted((r for r in parts if r["brand"] == brand), key=lambda r: r["part"]))
        n = sum(1 for h in hits if h["brand"] == brand)
        assert text.startswith(f"# Competitor report: {brand}")
        assert [int(m) for m in re.findall(r"^### Source (\d+)$", text, re.M)] == list(range(1, n + 1))
        assert "## Summary" in text


def test_written_reports_are_split_into_pieces(spark, data_dir, tmp_path):
    out = str(tmp_path / "reports")
    written = report_jobs.write_reports(spark, f"{data_dir}/sf0.001", out, "T").collect()
    assert written and all(r["chars"] <= 10000 for r in written)
    accounts = {r["account"]: r["report"] for r in report_jobs.account_analysis_report(spark, f"{data_dir}/sf0.001", "T").collect()}
    back = read_reports(spark, out).filter("kind = 'account'").collect()
    for account, report in accounts.items():
        pieces = sorted((r for r in back if r["key"] == account), key=lambda r: r["piece"])
        assert "".join(p["text"] for p in pieces) == report
