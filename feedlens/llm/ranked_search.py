"""Ranked lexical search by sequential reads of impact-sorted postings.

For a set of queries, each task turns its documents into blocks. A block has one
list of postings (document, impact) per query term, highest impact first. The
lists of a query are read from the top, and every document keeps a score interval:
the lower end is what was read of it, the upper end adds the highest impact still
ahead in each list where it was not met yet. Documents whose upper end is below the
k-th best score fall out. Reading goes on until every document left is known exactly,
so members, ties and scores are those of scoring everything. The best scores of earlier
blocks carry over, and most later blocks are left after their first postings.

Documents never leave their task. The first pass keeps, of each document, its length and
its counts of query terms, from which the corpus statistics follow; the second sends k rows
per query and task to the shuffle. Queries are shared with all tasks in groups of
about `group_terms` terms, so their number is not limited.

Scores use whole numbers, apart from the logarithm in a term's weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedlens.llm.staging import saved, text_runs

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII. In UTF-8
# every byte of such a character is above 127, so one byte table finds and lower-cases terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

TOP = 10
FIRST_READ, READ_GROWTH = 64, 4
BLOCK_DOCUMENTS, BLOCK_POSTINGS, BLOCK_CELLS = 8192, 2_000_000, 1 << 26
GROUP_TERMS = 500_000


def terms(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


def _term_lists(queries: DataFrame) -> DataFrame:
    """item_id and its distinct terms; rows that share an id are one query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(text.as_py() or ""))) for text in batch["text"]]
            row = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].take(pa.array(row)), pa.array([t for x in found for t in x], pa.binary())], ["item_id", "term"]
            )

    kind = queries.schema["item_id"].dataType.simpleString()
    return queries.select("item_id", "text").mapInArrow(split, f"item_id {kind}, term binary").distinct()


def _query_term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms and, for query terms, how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for run in text_runs(batch["text"]):
                sizes, numbers, counts = [], [], []
                for text in run:
                    words = terms(text)
                    found = Counter(filter(vocabulary.__contains__, words))
                    sizes.append(len(words))
                    numbers.append([vocabulary[t] for t in found])
                    counts.append(list(found.values()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(run)), pa.array(sizes, pa.int64()),
                     pa.array(numbers, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                    ["doc_id", "n", "terms", "counts"],
                )
                done += len(run)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


class ImpactLists:
    """The postings of a block of documents, by term and falling impact."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int):
        order = np.lexsort((-impact, term))
        self.document, self.impact, self.documents = document[order], impact[order], documents
        self.terms, starts = np.unique(term[order], return_index=True)
        self.starts = np.append(starts, len(order))

    def best(self, query: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the k best and have `floor` or more, with
        their exact scores."""
        at = np.minimum(np.searchsorted(self.terms, query), len(self.terms) - 1)
        held = self.terms[at] == query
        at, weights = at[held], weights[held]
        start, end = self.starts[at], self.starts[at + 1]
        ahead = weights * self.impact[start]  # the most that a posting not yet read can add
        low = np.zeros(self.documents, np.int64)
        met = np.zeros((len(at), self.documents), bool)
        alive = np.arange(self.documents)
        depth, step = start.copy(), FIRST_READ
        if ahead.sum() < floor:
            return alive[:0], low[:0]
        while ahead.any():
            for i in np.flatnonzero(ahead):
                stop = min(depth[i] + step, end[i])
                found = self.document[depth[i] : stop]
                low[found] += weights[i] * self.impact[depth[i] : stop]
                met[i, found] = True
                depth[i] = stop
                ahead[i] = weights[i] * self.impact[stop] if stop < end[i] else 0
            if len(alive) > k:
                floor = max(floor, int(np.partition(low[alive], len(alive) - k)[len(alive) - k]))
            missing = ahead @ ~met[:, alive]
            possible = low[alive] + missing >= floor
            alive = alive[possible]
            if not missing[possible].any():
                break
            step *= READ_GROWTH
        return alive, low[alive]


def _search(counted: DataFrame, names: pa.Array, items: list[np.ndarray], weights: np.ndarray, documents: int, length: int,
            k: int, kind: str) -> DataFrame:
    """The k best documents of each task for each item: item_id, doc_id, score."""
    # An item notes for each of its terms which documents were met: a long item takes smaller blocks.
    block_documents = max(1, min(BLOCK_DOCUMENTS, BLOCK_CELLS // max(map(len, items))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]  # scores, ids

        def add(block: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(block).combine_chunks()
            ids, sizes = table["doc_id"].to_numpy(), table["n"].to_pylist()
            term = table["terms"].combine_chunks().flatten().to_numpy()
            if not len(term):
                return
            document = np.repeat(np.arange(len(ids)), table["terms"].combine_chunks().value_lengths().to_numpy())
            tf = table["counts"].combine_chunks().flatten().to_numpy()
            # Python's whole numbers: documents times length can exceed 64 bits before the division.
            m = np.array([10 + 90 * n * documents // length for n in sizes], np.int64)
            lists = ImpactLists(document, term, 1_000_000_000 * tf // (1000 * tf + 8 * m[document]), len(ids))
            for i, item in enumerate(items):
                scores, kept = best[i]
                found, score = lists.best(item, weights[item], k, max(1, int(scores[-1])) if len(scores) == k else 1)
                if len(found):
                    scores, kept = np.append(scores, score), np.append(kept, ids[found])
                    order = np.lexsort((kept, -scores))[:k]
                    best[i] = scores[order], kept[order]

        block, rows, postings = [], 0, 0
        for batch in batches:
            for part in (batch.slice(i, block_documents) for i in range(0, batch.num_rows, block_documents)):
                block.append(part)
                rows, postings = rows + part.num_rows, postings + len(part["terms"].flatten())
                if rows >= block_documents or postings >= BLOCK_POSTINGS:
                    add(block)
                    block, rows, postings = [], 0, 0
        if block:
            add(block)
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(np.repeat(np.arange(len(items)), [len(s) for s, _ in best]))),
             pa.array(np.concatenate([ids for _, ids in best])), pa.array(np.concatenate([s for s, _ in best]))],
            ["item_id", "doc_id", "score"],
        )

    return counted.filter(F.size("terms") > 0).mapInArrow(search, f"item_id {kind}, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = TOP, group_terms: int = GROUP_TERMS) -> DataFrame:
    """The `k` best documents (doc_id, text) for each query (item_id, text) with a
    score above 0: item_id, rank from 1, doc_id, score. Equal scores go to the smaller doc_id.

    Null texts have no terms; a query without terms, or whose terms stand nowhere, gets
    no rows. Rows of `queries` that share an id, null included, are one query with
    the terms of all. Rows of `docs` each count as a document, stored copies too; documents
    without an id count in the statistics but are never returned."""
    spark = docs.sparkSession
    asked = saved(_term_lists(queries), "query-terms")
    groups = -(-asked.count() // group_terms)
    kind = asked.schema["item_id"].dataType.simpleString()
    ranked = []
    for group in range(groups):
        mine = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group)
        by_item: dict[object, list[bytes]] = {}
        for r in mine.collect():  # about group_terms rows
            by_item.setdefault(r["item_id"], []).append(bytes(r["term"]))
        if not by_item:
            continue
        names = pa.array(list(by_item), to_arrow_type(asked.schema["item_id"].dataType))
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*by_item.values())))}
        items = [np.array(sorted(vocabulary[t] for t in found), np.int64) for found in by_item.values()]
        counted = saved(_query_term_counts(docs, vocabulary), "query-term-counts")
        documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
        weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64
        )
        found = _search(counted.filter("doc_id is not null"), names, items, weights, documents, length, k, kind)
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        top = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        ranked.append(top.select("item_id", "rank", "doc_id", "score"))
    empty = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, ranked) if ranked else empty
