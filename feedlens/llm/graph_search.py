"""Approximate nearest neighbours by cosine, from one graph per shard.

Vectors are dealt into shards by their content. Each shard gets a navigable
small-world graph (`neighbour_graph`), stored as a row of flat arrays: vectors, links and
the ids behind each node. Every query searches every shard's graph, and the shards'
results are merged. Scores are exact; what may be missed is a neighbour that the graph
search does not meet. On 13,000 random directions of 64 components it finds 99% of them.

Equal vectors are one node, so a vector stored a million times cannot fill a graph with
itself. Of its ids the k + 1 smallest are kept, since no other can be among a query's k
nearest.

Vectors that are null, all zeros or hold a null, NaN or infinite component take no part,
nor do rows without an id. A shorter vector counts as filled up with zeros. Repeated rows
count once; rows that share an id but not the vector are searched one by one and are never
each other's neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.neighbour_graph import ROOM, NeighbourGraph, layer_sizes
from feedlens.llm.staging import saved
from feedlens.llm.topk_search import usable

SHARD_VECTORS = 16_384
TASK_QUERIES = 16_384
SEARCH_WIDTH = 200


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors in double precision, each divided by a power of two (which is exact)
    so that no square overflows."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.ldexp(out, -np.frexp(np.abs(out).max(axis=1, initial=0))[1][:, None])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)


def _graphs(rows: DataFrame, shards: int, width: int) -> DataFrame:
    """One row per shard: its nodes' vectors, the ids of node i (ids[starts[i]] to
    ids[starts[i + 1]]), and the links of all layers."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        vectors, ids = _matrix(table["embedding"], width), table["vec_id"].to_numpy()
        numbers: dict[bytes, int] = {}
        node = np.array([numbers.setdefault(v.tobytes(), len(numbers)) for v in vectors])
        shuffled = np.random.default_rng(0).permutation(len(numbers))[node]
        order = np.argsort(shuffled, kind="stable")
        starts = np.append(np.searchsorted(shuffled[order], np.arange(len(numbers))), len(order))
        vectors = vectors[order][starts[:-1]]
        links = np.concatenate([layer.ravel() for layer in NeighbourGraph.build(_unit(vectors)).layers])
        return pa.table(
            {"shard": table["shard"][:1], "ids": [ids[order]], "starts": [starts], "vectors": [vectors.ravel()], "links": [links]}
        )

    schema = "shard int, ids array<bigint>, starts array<bigint>, vectors array<double>, links array<int>"
    return rows.repartition(4 * shards, "shard").groupBy("shard").applyInArrow(build, schema)


def _search(graphs: pa.Table, asking: pa.Table, k: int, reach: int, width: int) -> pa.Table:
    """The k nearest of one shard for a batch of queries."""
    found: list[np.ndarray] = []
    scores: list[np.ndarray] = []
    queries, query_ids, keys = _matrix(asking["embedding"], width), asking["vec_id"].to_numpy(), asking["key"].to_numpy()
    norms = np.linalg.norm(queries, axis=1)
    for graph in graphs.to_pylist() if len(queries) else []:  # one row, or none if nothing was indexed
        ids, starts = np.array(graph["ids"]), np.array(graph["starts"])
        vectors = np.array(graph["vectors"]).reshape(-1, width)
        sizes = np.cumsum([0, *layer_sizes(len(vectors))]) * ROOM
        flat = np.array(graph["links"], np.int32)
        layers = [flat[a:b].reshape(-1, ROOM) for a, b in zip(sizes, sizes[1:])]
        nodes = NeighbourGraph(_unit(vectors), layers).search(_unit(queries), reach)
        lengths = np.linalg.norm(vectors, axis=1)
        for q, mine in enumerate(nodes):
            mine = mine[mine >= 0]
            cosine = vectors[mine] @ queries[q] / (lengths[mine] * norms[q])
            count = starts[mine + 1] - starts[mine]
            member = np.concatenate([ids[starts[m] : starts[m + 1]] for m in mine])
            score = np.repeat(cosine, count)
            other = member != query_ids[q]
            member, score = member[other], score[other]
            best = np.lexsort((member, -score))[:k]
            found.append(np.stack([np.full(len(best), query_ids[q]), np.full(len(best), keys[q]), member[best]], axis=1))
            scores.append(score[best])
    table = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    score = np.concatenate(scores) if scores else np.zeros(0)
    return pa.table([pa.array(table[:, 0]), pa.array(table[:, 1]), pa.array(table[:, 2]), pa.array(score)],
                    ["query_id", "key", "vec_id", "score"])


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, reach: int = SEARCH_WIDTH, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """For each row of `vectors` (vec_id, embedding) that `is_query` picks, its `k`
    nearest other rows: query_id, rank from 1, vec_id, score (the cosine). All rows if
    there are fewer. `reach` is how many nodes a search keeps in sight: more find more."""
    embedding = F.col("embedding")
    there = F.col("vec_id").isNotNull() & usable(embedding) & F.exists(embedding, lambda x: x != 0)
    rows = saved(
        vectors.filter(there)
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
        .distinct(),
        "searchable-vectors",
    )
    total, asked, width = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.coalesce(F.max(F.size(embedding)), F.lit(0))).first()
    shards, batches = -(-total // shard_vectors) or 1, -(-asked // TASK_QUERIES) or 1
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    members = (
        rows.withColumn("_copy", F.row_number().over(copies))
        .filter(F.col("_copy") <= k + 1)
        .select("vec_id", "embedding", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"))
    )
    index = saved(_graphs(members, shards, width), "neighbour-graphs")
    cell = ["shard", "batch"]
    each_batch = F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch")
    each_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    queries = rows.filter("asks").select(
        "vec_id", "embedding", F.xxhash64("embedding").alias("key"),
        F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int").alias("batch"), each_shard,
    )
    tasks = 4 * shards * batches
    found = (
        index.select("*", each_batch).repartition(tasks, *cell).groupBy(*cell)
        .cogroup(queries.repartition(tasks, *cell).groupBy(*cell))
        .applyInArrow(
            lambda graphs, asking: _search(graphs, asking, k, reach, width),
            "query_id bigint, key bigint, vec_id bigint, score double",
        )
    )
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
