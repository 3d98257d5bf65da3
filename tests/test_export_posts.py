"""From raw export files to analyses, and the cases that must not lose data."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedlens.operators.ranking import number_rows
from feedlens.operators.reports import report_pieces
from feedlens.sinks.reports import read_reports, write_reports
from feedlens.streaming.common import read_table_stream
from feedlens.streaming.posts import post_state_stream

AT = dt.datetime(2025, 1, 1)
# Invented posts; some fields have the wrong JSON type on purpose.
GOOD = {"id": "1", "ownerUsername": "a", "timestamp": "2024-03-05T07:00:30.000Z", "likesCount": 5, "commentsCount": 1,
        "hashtags": ["x", 3], "childPosts": [{"id": 1}, "t"], "latestComments": [{"id": "c", "text": 7, "likesCount": 2}]}
WRONG = {"id": "2", "type": 5, "ownerUsername": "a", "likesCount": "1.2k"}


def files(spark, bodies):
    rows = [(i, f"{i}.json", AT, b, f"name{i}" if i else None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id bigint, path string, received_at timestamp, body string, owner string")


def test_rows_with_a_null_key_are_numbered(spark):
    rows = spark.createDataFrame([(None, 3), (None, 1), ("a", 2)], "k string, v int")
    assert {tuple(r) for r in number_rows(rows, ["k"], [F.col("v").asc()]).collect()} == {(None, 1, 1), (None, 3, 2), ("a", 2, 1)}


def test_a_post_held_twice_by_one_export_keeps_its_latest_record(spark, tmp_path, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/posts.parquet").limit(1)
    later = rows.withColumns({"scraped_at": F.col("scraped_at") + F.expr("interval 1 hour"), "likesCount": F.lit(99).cast("bigint"),
                              "pos": F.col("pos") + 1})
    rows.withColumn("likesCount", F.lit(5).cast("bigint")).unionByName(later).write.parquet(f"{tmp_path}/posts")
    state = post_state_stream(read_table_stream(spark, f"{tmp_path}/posts"), f"{tmp_path}/out").collect()
    assert [(r["likes"], r["times_seen"]) for r in state] == [(99, 1)]


def test_report_pieces_sort_by_part_and_keep_numeric_names(spark, tmp_path):
    parts = spark.createDataFrame([("007", 9999, "b"), ("007", 10000, "c"), ("007", 1, "a")], "brand string, part int, report string")
    assert "".join(r["text"] for r in report_pieces(parts, "brand").orderBy("piece").collect()) == "abc"
    assert {r["key"] for r in write_reports({"brand": (parts, "brand")}, f"{tmp_path}/r").collect()} == {"007"}
    assert "".join(r["text"] for r in read_reports(spark, f"{tmp_path}/r").orderBy("piece").collect()) == "abc"


def test_short_reports_are_written_by_several_tasks(spark, tmp_path):
    reports = spark.range(40).select(F.col("id").cast("string").alias("account"), F.lit("text").alias("report"))
    assert write_reports({"account": (reports, "account")}, f"{tmp_path}/r").count() == 40
    assert len({f.name.split("-")[1] for f in (tmp_path / "r").rglob("part-*.txt")}) > 1


@pytest.mark.parametrize("packed", [False, True])
def test_reports_read_back_alike_packed_or_not(spark, tmp_path, packed):
    parts = spark.createDataFrame([("007", 2, "c\nd"), ("007", 1, "a" * 10_001), (None, 1, "x")], "brand string, part int, report string")
    written = write_reports({"brand": (parts, "brand"), "shop": (parts, "brand")}, f"{tmp_path}/r", packed).collect()
    assert sorted((r["kind"], r["key"], r["chars"]) for r in written if r["key"]) == [
        (kind, "007", chars) for kind in ("brand", "shop") for chars in (1, 3, 10_000)
    ]
    back = read_reports(spark, f"{tmp_path}/r").filter("kind = 'shop' AND key = '007'").orderBy("piece").collect()
    assert "".join(r["text"] for r in back) == "a" * 10_001 + "c\nd"


def test_numbering_shuffles_rows_once(spark):
    rows = spark.range(2000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"), F.lit("x").alias("wide"))
    numbered = number_rows(rows, ["k"], [F.col("v").asc()], partitions=5)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan
    assert numbered.filter(F.col("row_no") != F.floor(F.col("v") / 3) + 1).isEmpty()
