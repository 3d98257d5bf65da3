"""Document quality by a generalised additive model with pair interactions.

A text is described by a few measures of its own (word lengths, upper case,
symbols, repetition, ...). Each measure is cut into bins at its quantiles. The
model is one lookup table per measure and one small table per chosen pair of
measures; a score is the sum of the looked-up values, put through the logistic
function. Tables are learned by boosting in turns: each step fits a shallow
tree of one measure, or a pair's grid, to what the model still gets wrong, and
adds a small part of it to the table.

The model is fitted on at most `rows` labelled documents, chosen by a hash of
their id; all documents are scored. Null and empty texts have all measures at
zero and are scored like any other. Without labels every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("length", "word_length", "upper", "symbols", "digits", "doubled", "variety", "long_words", "stops", "lines",
            "commas", "bars")
SYMBOLS = b"!$%&*#@^~=<>{}[]\\+_"
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, LEAF_ROWS = 300, 0.1, 20
TRAINING_ROWS = 20_000


def measures(text: str | None) -> tuple[float, ...]:
    """The measures of one text, in the order of MEASURES."""
    text = text or ""
    words = text.split()
    if not words:
        return (0.0,) * len(MEASURES)
    n, raw = len(words), text.encode()
    lines = text.splitlines()
    return (
        float(np.log1p(len(text))),
        len(text) / n,
        sum(map(str.isupper, words)) / n,
        (len(raw) - len(raw.translate(None, SYMBOLS))) / len(raw),
        (len(raw) - len(raw.translate(None, b"0123456789"))) / len(raw),
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n,
        max(map(len, words)) / 100,
        text.count(".") / n,
        len(set(lines)) / max(1, len(lines)),
        text.count(",") / n,
        text.count("|") / n,
    )


@dataclass
class AdditiveModel:
    """Bin edges per measure, a table per measure and one per pair."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    grids: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of measures."""
        total = np.full(len(x), self.base)
        if self.edges and len(x):
            bins = self.bins(x)
            for i, table in enumerate(self.tables):
                total += table[bins[:, i]]
            for (i, j), grid in zip(self.pairs, self.grids):
                total += grid[bins[:, i] * PAIR_BINS // BINS, bins[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _step(gradient: np.ndarray, curvature: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A tree with up to three leaves over ordered bins: the value per bin."""
    cuts = [0, len(rows)]
    for _ in range(2):
        best, at = 1e-9, None
        for low, high in zip(cuts[:-1], cuts[1:]):
            g, h, n = (np.cumsum(v[low:high]) for v in (gradient, curvature, rows))
            gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
            gain[(n < LEAF_ROWS) | (n[-1] - n < LEAF_ROWS)] = 0
            if gain.max() > best:
                best, at = gain.max(), low + int(gain.argmax()) + 1
        if at is None:
            break
        cuts = sorted([*cuts, at])
    sizes = np.diff(cuts)
    g, h = (np.add.reduceat(v, cuts[:-1]) for v in (gradient, curvature))
    return np.repeat(g / (h + 1), sizes)


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learns the tables from rows of measures `x` and labels `y` (0 or 1)."""
    if not len(y):
        return AdditiveModel()
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = AdditiveModel(base=float(np.log(rate / (1 - rate))))
    model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins, total = model.bins(x), np.full(len(y), model.base)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size), np.bincount(at, minlength=size)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = RATE * _step(*sums(bins[:, i], BINS))
            table += step
            total += step[bins[:, i]]
    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(x.shape[1]), 2)}

    def gain(pair: tuple[int, int]) -> float:
        g, h, _ = sums(cells[pair], PAIR_BINS**2)
        return float((g**2 / (h + 1)).sum())

    model.pairs = sorted(cells, key=gain, reverse=True)[:PAIRS]
    model.grids = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(ROUNDS // 4):
        for pair, grid in zip(model.pairs, model.grids):
            g, h, n = sums(cells[pair], PAIR_BINS**2)
            step = np.where(n >= LEAF_ROWS, RATE * g / (h + 1), 0)
            grid += step.reshape(grid.shape)
            total += step[cells[pair]]
    return model


def measures_column(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return of(text)


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """A model of the `quality` of `labels` (doc_id, quality), from at most
    `rows` of them; rows with a null label are ignored."""
    chosen = (
        labels.select("doc_id", F.col("quality").cast("double").alias("_y"))
        .filter(F.col("_y").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_y")
        .limit(rows)
    )
    known = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most `rows` short rows
        .select("doc_id", "_y", measures_column(F.col("text")).alias("_x"))
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    x = np.array(known["_x"].tolist(), float).reshape(len(known), len(MEASURES))
    return fit(x, known["_y"].to_numpy(float))


def quality_column(text: Column, model: AdditiveModel) -> Column:
    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        x = np.array([measures(t.as_py()) for t in texts]).reshape(len(texts), len(MEASURES))
        return pa.array(model.predict(x))

    return of(text)


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """`doc_id`, `held_out`, `score` and `predicted` (1 from `threshold` on) of
    every document. Labels of rows for which `held_out` is true are not used."""
    model = learn(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_column(F.col("text"), model).alias("score"))
    return scored.select("*", F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted"))
