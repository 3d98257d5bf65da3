"""Clustering, graph search and ranked search against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import centroid_clusters, graph_search, ranked_search
from feedlens.llm.neighbour_graph import NeighbourGraph

VECTORS = "vec_id bigint, embedding array<double>, cluster int, _copy int"


def vectors(spark, rows):
    """Rows with columns named like those the operators make themselves."""
    return spark.createDataFrame([(i, v, 7, 7) for i, v in rows], VECTORS)


def random_rows(n, width, seed=1, first=0):
    r = np.random.default_rng(seed)
    return [(first + i, [float(x) for x in row]) for i, row in enumerate(r.normal(size=(n, width)))]


def unusable(width):
    nan, inf = float("nan"), float("inf")
    return [(9001, None), (9002, []), (9003, [None] * width), (9004, [nan] * width), (9005, [inf] * width)]


# -- clusters ----------------------------------------------------------------


def plain_clusters(rows, k, rounds, width, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    starts = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in starts[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        for i, group in groups.items():
            centroids[i] = [sum(column) // len(group) for column in zip(*group)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, distance, cluster in found:
        inertia[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, d, c in found)


@pytest.mark.parametrize("rows", [
    random_rows(300, 5) + unusable(5) + [(9006, [1.0] * 4), (9007, [1.0] * 6)],
    [(i, [float(i % 3), 0.0, 0.0, 0.0, -1.5]) for i in range(40)],  # many on a plane half way between two
    random_rows(50, 5) + random_rows(50, 5),  # repeated rows
    random_rows(2, 5),
    unusable(5),
    [],
], ids=["random", "ties", "repeated", "few", "none usable", "empty"])
def test_clusters_equal_comparing_all_centroids(spark, rows):
    found = centroid_clusters.cluster_vectors(vectors(spark, rows), k=6, rounds=3, width=5, scale=64)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 6, 3, 5, 64)


def test_too_large_components_are_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        centroid_clusters.cluster_vectors(vectors(spark, [(1, [1e12] * 5)]), k=2, width=5).collect()


# -- nearest neighbours ------------------------------------------------------


def plain_neighbours(rows, k, asks):
    kept = {(i, tuple(v)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    found = {}
    for i, v in kept:
        if asks(i):
            a = np.array(v)
            scored = [(-float(a @ np.array(w) / (np.linalg.norm(a) * np.linalg.norm(w))), j) for j, w in kept if j != i]
            found[i] = sorted((round(s, 9), j) for s, j in scored)[:k]
    return found


def neighbours(df):
    found = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        found[r["query_id"]].append((round(-r["score"], 9), r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    return dict(found)


def every_tenth(spark_column="vec_id"):
    return F.pmod(spark_column, F.lit(10)) == 0


@pytest.mark.parametrize("rows", [
    random_rows(120, 6) + unusable(6) + [(9010, [0.0] * 6)],
    [(i, [1.0, 2.0, 0.0]) for i in range(60)] + random_rows(60, 3, first=100),  # one vector stored many times
    random_rows(60, 4) + random_rows(60, 4),
    random_rows(3, 4),
    random_rows(1, 4),
    unusable(4),
    [],
], ids=["random", "copies", "repeated", "few", "one", "none usable", "empty"])
def test_small_shards_find_all_neighbours(spark, rows):
    found = graph_search.nearest_neighbours(vectors(spark, rows), every_tenth(), k=5, shard_vectors=50)
    expected = {i: near for i, near in plain_neighbours(rows, 5, lambda i: i % 10 == 0).items() if near}
    assert neighbours(found) == expected


def test_graph_finds_at_least_nine_of_ten(spark):
    rows = random_rows(3000, 32, seed=3)
    rows += [(5000 + i, [x + 1e-3 * i for x in rows[0][1]]) for i in range(1000)]  # a large group of near copies
    found = neighbours(graph_search.nearest_neighbours(vectors(spark, rows), every_tenth(), k=5, shard_vectors=2000))
    expected = plain_neighbours(rows, 5, lambda i: i % 50 == 0)
    shared = sum(len({j for _, j in near} & {j for _, j in found[i]}) for i, near in expected.items())
    assert shared / sum(map(len, expected.values())) >= 0.9


def test_graph_reaches_every_node():
    r = np.random.default_rng(5)
    points = r.normal(size=(2000, 8)) + 8 * np.repeat(np.eye(8), 250, axis=0)  # eight groups far apart
    points = (points / np.linalg.norm(points, axis=1)[:, None]).astype(np.float32)
    graph = NeighbourGraph.build(points[r.permutation(2000)])
    own = graph.search(graph.vectors, 32)[:, 0]
    assert (own == np.arange(2000)).mean() > 0.99


# -- ranked search -----------------------------------------------------------


def plain_ranking(docs, items, k):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counts = [(i, Counter(words(t))) for i, t in docs]
    total = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for i, t in items:
        wanted[i] |= set(words(t))
    ranked = []
    for item, terms in wanted.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * total // length if length else 0
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms if c[t]
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        ranked += [(item, n + 1, doc, -s) for n, (s, doc) in enumerate(sorted(scores)[:k])]
    return sorted(ranked, key=str)


def random_text(r, words, n):
    """Made-up text over a small vocabulary in which low numbers are frequent."""
    return " ".join(r.choice(["W", "w", "ß", "é"]) + str(int(words * r.random() ** 3)) for _ in range(n))


def test_reading_in_steps_keeps_all_that_can_be_best(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 1)
    monkeypatch.setattr(ranked_search, "READ_GROWTH", 2)
    r = np.random.default_rng(2)
    for floor in (1, 60, 10_000):
        held = r.random((12, 200)) < r.random((12, 1))
        impact = np.where(held, r.integers(1, 9, held.shape), 0)  # many ties
        weights = r.integers(0, 6, 12)
        query = np.array([0, 2, 3, 7, 11, 99])
        score = weights[query[:-1]] @ impact[query[:-1]]
        term, document = np.nonzero(held)
        lists = ranked_search.ImpactLists(document, term, impact[term, document], 200)
        found, scores = lists.best(query, np.append(weights[query[:-1]], 5), 5, floor)
        best = np.lexsort((np.arange(200), -score))[:5]
        assert set(best[score[best] >= floor]) <= set(found)
        assert (score[found] == scores).all()


@pytest.mark.parametrize("group_terms", [10, 1000])
def test_ranking_equals_scoring_everything(spark, monkeypatch, group_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 50)
    r = random.Random(4)
    docs = [(i, random_text(r, 60, r.choice([1, 5, 50, 300]))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, " -- "), (503, docs[3][1]), (503, docs[3][1]), (None, docs[3][1]), (504, "w1 " * 40_000)]
    items = [(i, random_text(r, 60, r.choice([1, 4, 30]))) for i in range(20)]
    items += [(50, None), (51, ""), (52, "unheard"), (53, docs[3][1]), (53, "w1"), (None, "w2 w3"), (54, docs[5][1]), (54, docs[5][1])]
    found = ranked_search.rank_documents(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(3),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, rank int"),
        group_terms=group_terms,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, 10)


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")]), ([], [])])
def test_ranking_of_empty_tables(spark, docs, items):
    found = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    )
    assert found.collect() == []
