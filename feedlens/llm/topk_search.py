"""Exact top-k search by inner product, score at a time.

Vectors are turned into whole numbers, and each block of vectors into an index
whose postings (vector, dimension, value) are ordered by impact, the absolute
value, and cut into segments of falling impact. For a block of queries the
segments are added up from the highest impact on. After each segment every
vector's final score is known up to a bound: what is left of it is at most the
query's absolute values times the next segment's impact. Processing stops only
when this proves that few vectors can still reach the top k, and all of those
are then scored exactly. So the result equals that of comparing everything.

Vectors that are null or hold a null, NaN or infinite component take no part,
as queries or candidates. A shorter vector counts as filled up with zeros. Equal
scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.staging import saved

SEGMENTS = 6
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
RESCORED_SHARE = 0.05  # share of the pairs that may be left for exact scoring


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("bigint"))


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


class ImpactIndex:
    """Postings of a block of vectors, in segments of falling impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        impact = np.abs(vectors)
        used = impact[impact > 0]
        levels = np.unique(np.quantile(used, np.linspace(1, 0, SEGMENTS + 1)[1:-1])) if len(used) else np.zeros(0)
        self.bounds = [*levels[::-1], 0.0]  # no value of a later segment is above its segment's bound
        above = np.inf
        self.segments = []
        for bound in self.bounds:
            self.segments.append(np.where((impact > bound) & (impact <= above), vectors, 0).astype(float))
            above = bound

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) positions of all pairs that can be among a query's
        top k. `own` is each query's own position here, or -1."""
        weights = queries.astype(float)
        reach = np.abs(weights).sum(axis=1)
        score = np.zeros((len(queries), len(self.vectors)))
        mine = np.flatnonzero(own >= 0)
        k = min(k, len(self.vectors))
        for segment, bound in zip(self.segments, self.bounds):
            score += weights @ segment.T
            score[mine, own[mine]] = -np.inf
            left = reach * bound
            worst = np.partition(score, len(self.vectors) - k, axis=1)[:, len(self.vectors) - k] - left
            possible = score + left[:, None] >= worst[:, None]
            if possible.mean() <= RESCORED_SHARE:
                break
        possible[mine, own[mine]] = False
        return np.nonzero(possible)


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(lists), width), np.int64)
    for row, values in zip(out, lists):
        row[: len(values)] = values.values.to_numpy(zero_copy_only=False)
    return out


def top_k_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row of `vectors` (vec_id, embedding) that `is_query` picks, its
    `k` best other rows: query_id, rank from 1, vec_id, score. All rows if
    there are fewer."""
    usable_rows = vectors.filter(usable(F.col("embedding")))
    rows = saved(
        usable_rows.select(
            F.col("vec_id").cast("bigint").alias("vec_id"), quantised(F.col("embedding"), scale).alias("v"), is_query.alias("q")
        ),
        "quantised-vectors",
    )
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    blocks, batches = -(-total // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    hashed = F.xxhash64("vec_id")
    each_batch = F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch")
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    index = rows.select("vec_id", "v", F.pmod(hashed, F.lit(blocks)).cast("int").alias("block"), each_batch)
    queries = rows.filter("q").select("vec_id", "v", F.pmod(hashed, F.lit(batches)).cast("int").alias("batch"), each_block)

    def search(found: pa.Table, asking: pa.Table) -> pa.Table:
        ids, query_ids = (t["vec_id"].to_numpy() for t in (found, asking))
        width = max([len(x) for t in (found, asking) for x in t["v"]], default=0)
        best: list[np.ndarray] = [np.zeros((0, 3), np.int64)]
        if len(ids) and len(query_ids):
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            block, wanted = _matrix(found["v"], width)[order], _matrix(asking["v"], width)
            at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
            own = np.where(ids[at] == query_ids, at, -1)
            query, member = ImpactIndex(block).search(wanted, own, k)
            for i in range(0, len(query), 1 << 20):
                q, m = query[i : i + (1 << 20)], member[i : i + (1 << 20)]
                exact = np.einsum("ij,ij->i", wanted[q], block[m])
                best.append(np.stack([query_ids[q], ids[m], exact], axis=1))
        table = np.concatenate(best)
        table = table[np.lexsort((table[:, 1], -table[:, 2], table[:, 0]))]
        starts = np.flatnonzero(np.r_[True, table[1:, 0] != table[:-1, 0]]) if len(table) else np.zeros(0, int)
        place = np.arange(len(table)) - np.repeat(starts, np.diff(np.r_[starts, len(table)]))
        table = table[place < k]
        return pa.table([pa.array(table[:, i]) for i in range(3)], ["query_id", "vec_id", "score"])

    found = (
        index.groupBy("block", "batch")
        .cogroup(queries.groupBy("block", "batch"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
