"""Each stage of the corpus pipeline on odd rows: null, empty and long texts,
repeated rows, null ids, further columns with clashing names, empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _found int, _row int"
WORDS = ["the river", "an apple", "winter", "green", "paper", "of stone", "under the bridge", "seven lamps", "bread", "people walk"]


def english(seed, n=60):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


LEAKED = "which of the seven lamps in the old harbour was lit first by the keeper after the great storm of that winter"
# Made up for the test, like every other text here.
SECRET = english(5) + " password = hunter2hunter2 " + english(6)
ROWS = {
    "null": (1, None), "empty": (2, ""), "plain": (3, english(1)), "repeated": (3, english(1)), "copy": (4, english(1)), "no id": (None, english(2)),
    "no id, copy": (None, english(2)), "same id": (3, english(3)), "leaked": (6, f"{english(4)} {LEAKED} {english(7)}"), "secret": (7, SECRET),
    "long": (8, english(8, 40_000)), "no letters": (9, "12 34 56"),
}


def documents(spark, names):
    rows = [(i, t, "en", "web", len(t or ""), 1, 2) for i, t in (ROWS[n] for n in names)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame([(1, LEAKED)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def kept(spark, stage, tables, names=tuple(ROWS)):
    docs = documents(spark, names)
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
    assert found.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in found.collect() if (r["_found"], r["_row"]) == (1, 2)), key=str)


def rows(*without):
    return sorted((row for name, row in ROWS.items() if name not in without), key=str)


def test_language_drops_texts_without_letters(spark, tables):
    assert kept(spark, "language", tables) == rows("null", "empty", "no letters")


def test_one_of_each_group_of_copies_stays(spark, tables):
    # A null and an empty text are alike.
    assert kept(spark, "near_duplicates", tables) in (
        rows(gone, "repeated", same, "no id, copy") for gone in ("null", "empty") for same in ("copy", "plain")
    )


def test_only_rows_with_a_benchmark_item_go(spark, tables):
    assert kept(spark, "decontamination", tables) == rows("leaked")


def test_secrets_are_blanked_and_all_rows_stay(spark, tables):
    found = kept(spark, "secrets", tables)
    assert len(found) == len(ROWS) and rows("secret") == [r for r in found if r[0] != 7]
    assert "hunter2" not in dict(found)[7] and english(6) in dict(found)[7]


def test_every_row_gets_tokens(spark, tables):
    docs = documents(spark, ROWS)
    assert dict(corpus_pipeline.STAGES)["tokens"](spark, docs, tables).count() == len(ROWS)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_tables_stay_empty(spark, tables, stage):
    assert dict(corpus_pipeline.STAGES)[stage](spark, documents(spark, ["plain"]).limit(0), tables).count() == 0
