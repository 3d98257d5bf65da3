"""Removal of long passages that a corpus repeats, byte by byte.

A byte goes when a string of `length` bytes that covers it also starts
anywhere else in the corpus, the same document included. Strings are judged on
the texts as given, so all copies go.

Suffix arrays find the repeats, but only where there can be any. Every window
of `length` bytes is filed under the smallest hash of its short substrings;
equal windows are filed alike. Neighbouring windows with the same key form a
segment. Segments that share their key with no other are done. Equal ones are
folded into one; what is left is dealt by key into suffix arrays of bounded
size, which compare all segments of a key. A key with very many segments is
split into chunks that meet pair by pair.

Texts are taken as UTF-8; a null text is empty. Texts shorter than `length`
keep all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.staging import pair_cells, saved, sorted_groups
from feedlens.llm.suffix_array import SubstringHashes, repeated_starts

LENGTH = 400
KEY_BYTES = 64
CELL_SEGMENTS = 4096
ARRAY_BYTES = 2_000_000
SEGMENT = "doc_id {id}, start bigint, end bigint, key bigint, content bigint, periodic boolean"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` values, from minima over blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(behind[:last], ahead[width - 1 : width - 1 + last])


def segments(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Start, end, key and content hash of each segment, and whether its key
    occurs in it more than once, so that it may repeat itself."""
    if len(text) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    short = min(KEY_BYTES, length)
    hashes = SubstringHashes(np.frombuffer(text, np.uint8))
    keys = hashes(slice(0, len(text) - short + 1), slice(short, None))
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(29)
    least = _smallest(keys, length - short + 1)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    end = np.r_[first[1:], len(least)] - 1 + length
    own = least[first]
    windows = zip(first, end - short + 1, own)
    periodic = np.fromiter((np.count_nonzero(keys[i:j] == key) > 1 for i, j, key in windows), bool, len(first))
    return first, end, own, hashes(first, end), periodic


def _find_segments(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "end", "key", "content", "periodic"]
        for batch in batches:
            found = [segments((t.as_py() or "").encode(), length) for t in batch[1]]
            ids = batch[0].take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            columns = [np.concatenate(c) for c in zip(*found)] if found else []
            if columns:
                columns[2:4] = [c.view(np.int64) for c in columns[2:4]]
                yield pa.record_batch([ids, *map(pa.array, columns)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, SEGMENT.format(id=id_type))


def _segment_bytes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted segments (doc_id, start, end, key, content)."""
    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("key", "content", "start", "end")).alias("_cuts"))
    cut = docs.join(by_doc, "doc_id").select(F.encode("text", "utf-8").alias("_raw"), F.explode("_cuts").alias("_c"))
    piece = F.substring(F.col("_raw"), (F.col("_c.start") + 1).cast("int"), (F.col("_c.end") - F.col("_c.start")).cast("int"))
    return cut.select("_c.key", "_c.content", piece.alias("bytes"))


def _repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows in segments: key, content, and the bytes
    `low` to `high` of the segment that they cover."""

    def search(group: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        rows = []
        for (key, content, _), starts in zip(group, repeated_starts([g[2] for g in group], length)):
            if len(starts):
                breaks = np.flatnonzero(np.diff(starts) > length) + 1
                rows += [(key, content, int(run[0]), int(run[-1]) + length) for run in np.split(starts, breaks)]
        columns = zip(*rows) if rows else ((),) * 4
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["key", "content", "low", "high"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: dict[tuple[int, int], bytes] = {}
        size, cell = 0, None
        for table in sorted_groups(batches, ["key", "cell"]):
            for key, content, piece, at in zip(*(table[c].to_pylist() for c in ("key", "content", "bytes", "cell"))):
                if size > ARRAY_BYTES and (key, at) != cell:
                    yield search([(*k, b) for k, b in group.items()])
                    group, size = {}, 0
                cell = (key, at)
                size += len(piece) if (key, content) not in group else 0
                group[key, content] = piece
        yield search([(*k, b) for k, b in group.items()])

    cells = pair_cells(pieces, "key", "content", CELL_SEGMENTS, least=1)
    return (
        cells.repartition("key", "cell")
        .sortWithinPartitions("key", "cell")
        .mapInArrow(find, "key bigint, content bigint, low bigint, high bigint")
    )


def _without(raw: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *(at for run in runs for at in run), len(raw)]
    return b"".join(raw[low:high] for low, high in zip(edges[::2], edges[1::2]))


def _whole_characters(raw: bytes, low: int, high: int) -> tuple[int, int]:
    """The part of a run that begins and ends between characters."""
    while low < high and raw[low] & 0xC0 == 0x80:
        low += 1
    while low < high < len(raw) and raw[high] & 0xC0 == 0x80:
        high -= 1
    return low, high


def _cut(docs: DataFrame) -> DataFrame:
    """Applies the cuts of each document (column `_cuts`)."""

    @F.arrow_udf("struct<text: string, spans: array<struct<start: bigint, end: bigint>>, kept: binary>")
    def of(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, cuts):
            raw, runs = (text.as_py() or "").encode(), []
            for low, high in sorted((s["low"], s["high"]) for s in spans.as_py() or []):
                if runs and low <= runs[-1][1]:
                    low, high = runs[-1][0], max(runs.pop()[1], high)
                runs.append((low, high))
            whole = _without(raw, [_whole_characters(raw, *run) for run in runs])
            rows.append((whole.decode(), [{"start": low, "end": high} for low, high in runs], _without(raw, runs)))
        columns = zip(*rows) if rows else ((),) * 3
        types = [pa.string(), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["text", "spans", "kept"])

    return docs.select("doc_id", of("text", "_cuts").alias("_cut")).select("doc_id", "_cut.*")


def removal_figures() -> list[Column]:
    """From the columns of `cut_repeats`: the size of the text as given, the
    bytes and runs removed, and the digest of the bytes that remain."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return [
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    ]


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, `n_bytes`, `n_removed`, `n_spans` (removed runs)
    and the digest of what remains."""
    return cut_repeats(docs, length).select("doc_id", *removal_figures())


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, the `text` that remains, `spans` (removed runs,
    in bytes of the text as given) and `kept`, the remaining bytes. A run may
    begin or end within a character; `text` keeps such characters whole."""
    # Rows that share an id but not the text, and rows without an id, are told apart by a hash of the text.
    own_id = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    docs = docs.select(own_id.alias("doc_id"), "text")
    found = saved(_find_segments(docs, length), "text-segments")
    distinct = found.groupBy("key", "content").agg(
        F.count(F.lit(1)).alias("copies"),
        F.bool_or("periodic").alias("periodic"),
        F.min(F.struct("doc_id", "start", "end")).alias("at"),
    )
    keys = distinct.groupBy("key").agg(
        F.count(F.lit(1)).alias("_contents"), F.sum("copies").alias("_copies"), F.bool_or("periodic").alias("_periodic")
    )
    shared = keys.filter((F.col("_copies") > 1) | F.col("_periodic"))
    open_segments = saved(distinct.join(shared, "key"), "shared-segments")
    # A key with one content needs no comparison: its copies repeat each other.
    compared = open_segments.filter((F.col("_contents") > 1) | F.col("periodic")).select("key", "content", "at.*")
    copied = open_segments.filter("copies > 1").select(
        "key", "content", F.lit(0).cast("bigint").alias("low"), (F.col("at.end") - F.col("at.start")).alias("high")
    )
    pieces = saved(_segment_bytes(docs, compared), "segment-bytes")
    repeats = _repeats(pieces, length).unionByName(copied)
    cuts = (
        found.select("doc_id", "start", "key", "content")
        .join(repeats, ["key", "content"])
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("_cuts"))
    )
    cut = _cut(docs.join(saved(cuts, "repeated-spans"), "doc_id", "left"))
    return cut.withColumn("doc_id", F.col("doc_id.doc_id"))
