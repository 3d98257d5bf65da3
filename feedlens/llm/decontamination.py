"""Benchmark items inside training documents, exact or edited.

The seeds are word n-grams that few benchmark items share and, so that passages
common to many items have seeds too, the rarest of every stretch. A document's
n-grams are first tested against a filter of all seeds, whose size is fixed
however large the benchmark is; the few that pass are joined with the seeds
exactly. The Smith-Waterman method then finds the stretch of the item and of the
passage around a hit that align best, word by word. The similarity is the share of
the whole item's words that the alignment keeps, so words outside the stretch count
as missing; pairs from `similarity` on are reported. The filter also tells how long
the items of a seed are, so one long item does not lengthen the passages of others.

Words are runs of letters and digits in lower case, so case, punctuation and
line breaks do not matter. Null and empty texts, and items with fewer words
than a seed, match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.staging import saved

WORD = re.compile(r"\w+")
SEED_WORDS = 5
SIMILARITY = 0.8
ITEMS_PER_SEED = 3
STRETCH = 5  # successive n-grams of an item of which at least one is a seed
FILTER_BITS, PROBES = 23, 3
SCORE = 1 << 32  # one point of an alignment; what is below counts its matches
# A match outweighs two edited words, so that the end of an item stays in the stretch
# when several words before it were changed.
MATCH, MISMATCH, GAP = 3 * SCORE + 1, -SCORE, -SCORE


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def seed_hashes(words: list[str], n: int = SEED_WORDS) -> np.ndarray:
    """A hash of every run of `n` words."""
    runs = map(" ".join, zip(*(words[i:] for i in range(n))))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, runs), np.uint64, max(0, len(words) - n + 1))


def _places(hashes: np.ndarray) -> np.ndarray:
    """The places of the filter that stand for each hash."""
    parts = [(hashes >> np.uint64(i * 20)) & np.uint64((1 << FILTER_BITS) - 1) for i in range(PROBES)]
    return np.stack(parts).astype(np.int64)


def align(item: list[str], passage: list[str]) -> tuple[float, int]:
    """Share of the item's words kept by the best local alignment, and the passage
    word after its end."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(item))}
    there = np.array([numbers.get(w, -1) for w in passage])
    gain = [np.where(there == i, MATCH, MISMATCH) for i in range(len(numbers))]
    slope = np.arange(len(passage) + 1) * -GAP
    row = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        here = np.maximum(row + GAP, 0)
        here[1:] = np.maximum(here[1:], row[:-1] + gain[numbers[word]])
        row = np.maximum.accumulate(here + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best % SCORE / len(item), end


def item_seeds(benchmark: DataFrame) -> DataFrame:
    """`item_id`, `seed` and `n_words`: the item's n-grams that at most
    ITEMS_PER_SEED items hold, and the rarest of each STRETCH successive ones."""

    @F.arrow_udf("struct<seeds: array<bigint>, n_words: int>")
    def of(texts: pa.Array) -> pa.Array:
        words = [words_of(t.as_py()) for t in texts]
        seeds = [seed_hashes(w).view(np.int64) for w in words]
        return pa.StructArray.from_arrays(
            [pa.array(seeds, pa.list_(pa.int64())), pa.array(map(len, words), pa.int32())], ["seeds", "n_words"]
        )

    seeds = (
        benchmark.select("item_id", F.xxhash64("text").alias("_text"), of(F.col("text")).alias("_s"))
        .select("item_id", "_text", F.posexplode("_s.seeds").alias("_at", "seed"), F.col("_s.n_words").alias("n_words"))
        .distinct()
    )
    held = seeds.groupBy("seed").agg(F.count_distinct("item_id").alias("_items"))
    order = Window.partitionBy("item_id", "_text").orderBy("_at")
    last = F.greatest(F.col("n_words") - (SEED_WORDS - 1) - STRETCH, F.lit(0))  # where the last full stretch starts
    rarest = F.when(F.col("_at") <= last, F.min("_items").over(order.rowsBetween(0, STRETCH - 1)))
    return (
        seeds.join(held, "seed")
        .withColumn("_rarest", rarest)
        .withColumn("_most", F.max("_rarest").over(order.rowsBetween(1 - STRETCH, 0)))
        .filter(F.col("_items") <= F.greatest("_most", F.lit(ITEMS_PER_SEED)))
        .select("item_id", "seed", "n_words")
        .distinct()
    )


def _seed_filter(seeds: DataFrame) -> bytes:
    """A byte for each place: 0 where no seed stands, else the power of two (its
    exponent) that the longest item with a seed there does not exceed. At most one row per place is
    collected."""
    places = [
        F.shiftrightunsigned("seed", i * 20).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("place") for i in range(PROBES)
    ]
    size = F.ceil(F.log2("n_words")).cast("tinyint")
    found = seeds.select(F.explode(F.array(*places)).alias("place"), size.alias("size")).groupBy("place").agg(F.max("size").alias("size"))
    sizes = np.zeros(1 << FILTER_BITS, np.uint8)
    rows = found.toPandas()
    sizes[rows["place"].to_numpy(np.int64)] = rows["size"].to_numpy(np.uint8)
    return sizes.tobytes()


def _stretches(hits: np.ndarray, reach: np.ndarray, n_words: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Start, end and hits of the stretches that reach `reach` words to either side
    of each hit; those that overlap are joined."""
    starts, ends = np.maximum(hits - reach, 0), np.minimum(hits + SEED_WORDS + reach, n_words)
    order = np.argsort(starts, kind="stable")
    gaps = starts[order][1:] > np.maximum.accumulate(ends[order])[:-1]
    for run in np.split(order, np.flatnonzero(gaps) + 1):
        if len(run):
            yield int(starts[run].min()), int(ends[run].max()), hits[run]


def _passages(docs: DataFrame, seed_filter: bytes) -> DataFrame:
    """Stretches of words around seed hits, as far to either side as the longest
    item with that seed has words."""
    shared = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0], batch[1]):
                words = words_of(text.as_py())
                seeds = seed_hashes(words)
                size = sizes[_places(seeds)].min(axis=0)
                hits = np.flatnonzero(size)
                for start, end, run in _stretches(hits, 1 << size[hits].astype(np.int64), len(words)):
                    rows.append((doc_id.as_py(), start, words[start:end], np.unique(seeds[run]).view(np.int64)))
            ids, starts, passages, seeds = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch(
                [
                    pa.array(ids, batch[0].type),
                    pa.array(starts, pa.int64()),
                    pa.array(passages, pa.list_(pa.string())),
                    pa.array(seeds, pa.list_(pa.int64())),
                ],
                ["doc_id", "start_word", "words", "seeds"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, start_word bigint, words array<string>, seeds array<bigint>"
    )


def _alignment(item: Column, passage: Column) -> Column:
    @F.arrow_udf("struct<similarity: double, end: int>")
    def of(items: pa.Array, passages: pa.Array) -> pa.Array:
        found = [align(words_of(i.as_py()), p.as_py()) for i, p in zip(items, passages)]
        similarity, end = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(similarity, pa.float64()), pa.array(end, pa.int32())], ["similarity", "end"]
        )

    return of(item, passage).alias("_found")


def find_contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`doc_id`, `item_id`, `similarity` and `end_word` (the word of the
    document after the passage) of every item found in a document; a passage
    that occurs twice is reported once, by its best copy."""
    items = benchmark.select("item_id", F.col("text").alias("_item")).filter(F.col("item_id").isNotNull())
    seeds = saved(item_seeds(items.withColumnRenamed("_item", "text")), "benchmark-seeds")
    passages = saved(_passages(docs, _seed_filter(seeds)), "seed-passages")
    hits = passages.select("doc_id", "start_word", F.explode("seeds").alias("seed"))
    pairs = hits.join(seeds.select("seed", "item_id"), "seed").select("doc_id", "start_word", "item_id").distinct()
    aligned = (
        passages.drop("seeds")
        .join(pairs, ["doc_id", "start_word"])
        .join(items, "item_id")
        .select("doc_id", "item_id", "start_word", _alignment(F.col("_item"), F.col("words")))
    )
    return (
        aligned.filter(F.col("_found.similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("_found.similarity").alias("similarity"),
            F.max_by(F.col("start_word") + F.col("_found.end"), "_found.similarity").alias("end_word"),
        )
    )
