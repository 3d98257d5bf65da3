"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per position: set when more than half of
the hashes of its word shingles set it. Texts that differ little get
fingerprints that differ in few bits. To find those pairs without comparing
everything, the 64 bits are split into blocks. With at most `distance`
differing bits, at least `blocks - distance` blocks are equal, so each
fingerprint is filed under every choice of that many blocks, and only
fingerprints filed together are compared. Equal fingerprints are folded into
one before that, so large groups of copies cost one entry.

Texts are split at ASCII white space after lower-casing A-Z. A text with fewer
words than a shingle is one shingle; a null, empty or blank text has the
fingerprint zero and is compared like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import component_labels
from feedlens.llm.staging import pair_cells, saved, sorted_groups

BITS = 64
SHINGLES_AT_ONCE = 100_000
CELL_ROWS = 2048

# The bits of each octet value, and where the counts of each octet position start.
OCTET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)
OCTET_AT = np.arange(0, BITS // 8 * 256, 256)


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The unsigned 64-bit fingerprint of one text."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    ones = np.zeros((BITS // 8, 8))
    while hashes := list(map(xxhash.xxh64_intdigest, islice(shingles, SHINGLES_AT_ONCE), repeat(seed))):
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, BITS // 8)
        counts = np.bincount((octets + OCTET_AT).ravel(), minlength=BITS // 8 * 256)
        ones += counts.reshape(-1, 256) @ OCTET_BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > total).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """Fingerprint of a text column as a bigint that holds the same 64 bits."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return of(text)


def _block_keys(prints: Column, distance: int, blocks: int) -> Column:
    """One hash per choice of `blocks - distance` blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in range(blocks)]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - distance)):
        mask = sum(chosen)
        mask = mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(number), prints.bitwiseAND(F.lit(mask).cast("bigint"))))
    return F.array(*keys)


def _spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join what is within `distance` bits, one fewer than the
    fingerprints of each connected group."""
    links = []
    left = prints
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= distance
            found = left[near]
            links += [(int(root), int(x)) for x in found]
            reached += list(found)
            left = left[~near]
    return links


def near_fingerprints(prints: DataFrame, distance: int = 3, blocks: int = 6) -> DataFrame:
    """Links `a`, `b` between distinct fingerprints (column `fp`) that connect
    exactly those within `distance` bits, directly or through others."""
    if not 0 <= distance < blocks:
        raise ValueError("blocks must exceed distance")
    filed = prints.select("fp", F.explode(_block_keys(F.col("fp"), distance, blocks)).alias("block"))
    cells = pair_cells(filed, "block", "fp", CELL_ROWS)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["block", "cell"]):
            fps = table["fp"].to_numpy()
            block = table["block"].to_numpy()
            cell = table["cell"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (cell[1:] != cell[:-1])])
            links = []
            for start, end in zip(starts, np.r_[starts[1:], len(fps)]):
                if end - start > 1:
                    links += _spanning_links(fps[start:end], distance)
            a, b = zip(*links) if links else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (
        cells.repartition("block", "cell")
        .sortWithinPartitions("block", "cell")
        .mapInArrow(link, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    distance: int = 3,
    blocks: int = 6,
) -> DataFrame:
    """One row per document: the id, `fingerprint` (16 hexadecimal digits) and
    `component_id`, the smallest id among all documents reachable over pairs
    of fingerprints that differ in at most `distance` bits."""
    prints = saved(
        docs.select(F.col(id_col).alias("_id"), fingerprint_column(F.col(text_col), shingle_words).alias("fp")),
        "fingerprints",
    )
    distinct = saved(prints.groupBy("fp").agg(F.min("_id").alias("_least")), "distinct-fingerprints")
    labels = component_labels(near_fingerprints(distinct, distance, blocks))
    labelled = distinct.join(labels, F.col("fp") == F.col("node"), "left").select(
        "fp", "_least", F.coalesce("label", "fp").alias("label")
    )
    heads = labelled.groupBy("label").agg(F.min("_least").alias("component_id"))
    groups = saved(labelled.join(heads, "label").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fp").select(
        F.col("_id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
