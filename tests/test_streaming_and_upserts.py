"""Streams stopped and restarted part-way, and curation upserts, must give
the same tables as one batch run over all records."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens.operators import curation
from feedlens.streaming import posts as post_streams
from feedlens.streaming import search as search_streams
from feedlens.streaming.common import read_table_stream
from tests.conftest import as_multiset
from tests.helpers import BASE_TIME, post, posts_df

SLICES = 4


def write_slices(spark, source, folder, order_col, first, last):
    """Write slices [first, last) of `source`, ordered by `order_col`, as
    separate Parquet writes so the stream sees them as new files in order."""
    ranked = source.withColumn("_slice", F.ntile(SLICES).over(Window.orderBy(order_col, *source.columns[:3])))
    for i in range(first, last):
        ranked.filter(F.col("_slice") == i + 1).drop("_slice").write.parquet(f"{folder}/slice={i:02d}-data")


def posts_oracle(data_dir, scale, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW posts AS SELECT * FROM read_parquet('{data_dir}/{scale}/posts.parquet')")
    con.execute(f"CREATE VIEW search_results AS SELECT * FROM read_parquet('{data_dir}/{scale}/search_results.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


STREAMS = {
    "post_state": (post_streams.post_state_stream, post_streams.POST_STATE_SQL),
    "hashtag_counts": (post_streams.hashtag_count_stream, post_streams.HASHTAG_COUNTS_SQL),
    "daily_performance": (post_streams.daily_performance_stream, post_streams.DAILY_PERFORMANCE_SQL),
    "caption_enrichment": (post_streams.enrich_stream, post_streams.CAPTION_ENRICHMENT_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_post_stream_restarts(spark, data_dir, tmp_path, name):
    job, sql = STREAMS[name]
    posts = spark.read.parquet(f"{data_dir}/odd/posts.parquet")
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    # Newer scrapes arrive first, so late and older records must not win.
    write_slices(spark, posts, inbox, F.col("scraped_at").desc(), 0, 2)
    job(read_table_stream(spark, inbox, max_files_per_trigger=1), out)
    write_slices(spark, posts, inbox, F.col("scraped_at").desc(), 2, SLICES)
    job(read_table_stream(spark, inbox, max_files_per_trigger=1), out)
    final = job(read_table_stream(spark, inbox, max_files_per_trigger=1), out)
    cols, expected = posts_oracle(data_dir, "odd", sql)
    assert final.columns == cols
    assert as_multiset(final.collect()) == as_multiset(expected)


def test_source_mining_stream_restarts(spark, data_dir, tmp_path):
    hits = spark.read.parquet(f"{data_dir}/odd/search_results.parquet")
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    write_slices(spark, hits, inbox, F.col("fetched_at"), 0, 1)
    search_streams.source_mining_stream(read_table_stream(spark, inbox, 1), out)
    write_slices(spark, hits, inbox, F.col("fetched_at"), 1, SLICES)
    final = search_streams.source_mining_stream(read_table_stream(spark, inbox, 1), out)
    cols, expected = posts_oracle(data_dir, "odd", search_streams.SOURCE_MINING_SQL)
    assert as_multiset(final.collect()) == as_multiset(expected)


def test_stored_batches_hold_only_the_posts_they_touch(spark, tmp_path):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    later = BASE_TIME + dt.timedelta(days=1)
    batches = [
        [post(1, likesCount=5, scraped_at=later, export_id=2), post(2)],
        [post(1, likesCount=4)],  # an older scrape that arrives late
        [post(3)],
    ]
    for rows in batches:
        posts_df(spark, rows).coalesce(1).write.mode("append").parquet(inbox)
        state = post_streams.post_state_stream(read_table_stream(spark, inbox), out)
    assert {(r["id"], r["likes"], r["times_seen"]) for r in state.collect()} == {("p1", 5, 2), ("p2", 10, 1), ("p3", 10, 1)}
    stored = spark.read.parquet(f"{out}/posts")
    assert {(r["batch"], r["id"]) for r in stored.collect()} == {(0, "p1"), (0, "p2"), (1, "p1"), (2, "p3")}
