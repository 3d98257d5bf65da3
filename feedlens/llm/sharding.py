"""Reproducible shuffle of a corpus into shards.

Rows get a global number in the order of their id. A Feistel network, keyed
by the seed, permutes the numbers 0 to n-1: it permutes the next power of four
and walks on along a cycle until the value is below n. The shard and the slot
inside it follow from the permuted number alone, so they can be computed for
any row without a shuffle of the data, and shard sizes differ by one at most.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.ranking import global_index

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finaliser (multiply and xor-shift) as round function."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where each number of 0..n-1 goes under the permutation of that range."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (_mix(right, seed * ROUNDS + r) & mask)
        return (left << shift) | right

    out = once(numbers.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= n)):
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def permuted_column(number: Column, n: int, seed: int) -> Column:
    @F.arrow_udf("bigint")
    def of(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), n, seed))

    return of(number)


def assign_shards(df: DataFrame, order: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """`df` with `shard` (0 to shards-1) and `slot` (gapless from 0 in each
    shard). `order` names columns that fix the row order; rows that tie in all
    of them may swap places. Nulls sort first. An empty table stays empty."""
    numbered, n = global_index(df, [F.col(c).asc_nulls_first() for c in order], "_number")
    place = permuted_column(F.col("_number"), n, seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / F.lit(shards)).cast("bigint"))
        .drop("_number", "_place")
    )


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """The shard plan of a corpus, one narrow row per document: size in bytes
    plus one for a separator (null text: 1), checksum, shard and slot."""
    text = F.coalesce(F.col("text"), F.lit(""))
    plan = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(plan, ["doc_id", "text_crc32", "size"], shards, seed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
