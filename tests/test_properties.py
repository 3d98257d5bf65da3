"""Property tests: column functions agree with plain-Python definitions on
random text, and chunking always round-trips."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.functions import caption_language, caption_length
from feedlens.operators.mining import text_chunks

ALPHABET = "abcXYZ019 \n\t.,?！абвЯЁёўқ😀❤️#@"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=60)), min_size=1, max_size=40)


def python_language(s):
    if not s:
        return "unknown"
    cyr = len(re.findall("[а-яА-ЯёЁ]", s))
    lat = len(re.findall("[a-zA-Z]", s))
    return "russian/uzbek_cyrillic" if cyr > lat else "uzbek_latin/english" if cyr < lat else "mixed"


@settings(max_examples=15, deadline=None)
@given(texts)
def test_language_and_length_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    got = df.select("i", caption_language("c").alias("lang"), caption_length("c").alias("n")).orderBy("i").collect()
    assert [r["lang"] for r in got] == [python_language(v) for v in values]
    assert [r["n"] for r in got] == [None if v is None else len(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(texts, st.integers(min_value=1, max_value=25))
def test_chunks_round_trip(spark, values, size):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "result_id long, text string")
    pieces = text_chunks(df, size=size).collect()
    for i, v in enumerate(values):
        mine = sorted((p["part"], p["chunk"]) for p in pieces if p["result_id"] == i)
        assert "".join(c for _, c in mine) == (v or "")
        assert all(len(c) <= size for _, c in mine)
        assert [p for p, _ in mine] == list(range(1, len(mine) + 1))
