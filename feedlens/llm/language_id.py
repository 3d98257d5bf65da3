"""Language of a text by unigram word pieces, summed over all segmentations.

A fixed public vocabulary gives the pieces. For each language a model holds
the probability of every piece. The probability of a word is the sum over all
ways to cut it into pieces, found by a forward algorithm; a text's is the
product over its words. The language with the highest posterior wins, and the
posterior is the score.

Piece probabilities are learned by expectation maximisation from labelled
texts, at most `rows_per_language` of each language (chosen by a hash of the
text). Pieces of over 12 letters are left out; shorter ones make up their words. Words are runs of letters in lower case. Runs of over 32 letters are
scored in parts of 32, so every letter counts.

A text that is null or has no letter gets `und` and the score 0, and so does
every text when no labelled rows exist. Languages that tie go by name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.piece_vocabulary import NORMAL, model_bytes, parse_model
from feedlens.llm.staging import text_runs

WORD = re.compile(r"[^\W\d_]{1,32}")
START = "▁"
SAMPLE_PARTS = 16
UNDETERMINED = "und"
FLOOR = 1e-7  # probability of a letter or piece never seen in a language
KNOWN_WORDS = 150_000
MAX_PIECE = 12


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case. Numerals such as ½ or Ⅷ are word
    characters for the pattern but no letters, so they are cut out."""
    found = WORD.findall((text or "").lower())
    if found and not "".join(found).isalpha():
        found = ["".join(run) for word in found for letters, run in groupby(word, str.isalpha) if letters]
    return found


def vocabulary(path: str | None = None) -> frozenset[str]:
    """Pieces of letters, in lower case, with a mark where a word starts."""
    model = parse_model(model_bytes(path))
    pieces = (p.lower() for p, kind in zip(model.pieces, model.kinds) if kind == NORMAL)
    return frozenset(p for p in pieces if len(p) <= MAX_PIECE and p.lstrip(START).isalpha())


class PieceTable:
    """Finds the numbers of many pieces at once. A piece is known by a 64-bit
    hash of its letters, extended letter by letter; a hash has one slot, and
    the few pieces that share a slot lie in further layers."""

    BITS = 20
    BY_LETTER, BY_SLOT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

    def __init__(self, pieces: Sequence[str]):
        self.hashes = np.zeros(len(pieces) + 1, np.uint64)  # number 0 is no piece
        self.layers: list[np.ndarray] = []
        for number, piece in enumerate(pieces, 1):
            letters = np.array([piece]).view(np.uint32)
            value = np.zeros(1, np.uint64)
            for letter in letters:
                value = self.extend(value, letter)
            self.hashes[number] = value[0]
        slots = self._slot(self.hashes)
        left = np.arange(1, len(pieces) + 1)
        while len(left):
            layer = np.zeros(1 << self.BITS, np.int32)
            layer[slots[left]] = left
            self.layers.append(layer)
            left = left[layer[slots[left]] != left]

    def extend(self, hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        return (hashes + letters.astype(np.uint64) + np.uint64(1)) * self.BY_LETTER

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes ^ (hashes >> np.uint64(29))) * self.BY_SLOT) >> np.uint64(64 - self.BITS)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        slots, found = self._slot(hashes), np.zeros(len(hashes), np.int32)
        for layer in self.layers:
            here = layer[slots]
            np.copyto(found, here, where=self.hashes[here] == hashes)
        return found


class Lattice:
    """All pieces in words of one length: for each start and end the number of
    the piece there, in each word that has one. A single letter outside the
    vocabulary counts as the piece 0."""

    def __init__(self, words: Sequence[str], table: PieceTable):
        letters = np.array([START + w for w in words]).view(np.uint32).reshape(len(words), -1)
        self.words, self.length = letters.shape
        self.edges: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        for start in range(self.length):
            hashes = np.zeros(self.words, np.uint64)
            for end in range(start + 1, min(self.length, start + MAX_PIECE) + 1):
                hashes = table.extend(hashes, letters[:, end - 1])
                piece = table.find(hashes)
                at = np.arange(self.words) if end == start + 1 else np.flatnonzero(piece)
                if len(at):
                    self.edges.append((start, end, at, piece[at]))

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Probability of reaching each position, by position, word, language."""
        reach = np.zeros((self.length + 1, self.words, probability.shape[1]))
        reach[0] = 1.0
        for start, end, at, piece in self.edges:
            reach[end][at] += reach[start][at] * probability[piece]
        return reach

    def expected_counts(self, probability: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of the words."""
        reach = self.forward(probability)
        rest = np.zeros_like(reach)
        rest[-1] = weight / reach[-1]
        counts = np.zeros_like(probability)
        for start, end, at, piece in reversed(self.edges):
            onward = rest[end][at] * probability[piece]
            used = reach[start][at] * onward
            for k in range(counts.shape[1]):
                counts[:, k] += np.bincount(piece, used[:, k], len(counts))
            rest[start][at] += onward
        return counts


def _by_length(words: Sequence[str], at_once: int = 5_000) -> Iterator[np.ndarray]:
    """Positions of words of equal length, in bounded runs."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for run in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for i in range(0, len(run), at_once):
            yield run[i : i + at_once]


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    probability: np.ndarray  # by piece number, then language

    def word_scores(self, words: Sequence[str], table: PieceTable) -> np.ndarray:
        """Logarithm of each word's probability in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        for at in _by_length(words):
            scores[at] = np.log(Lattice([words[i] for i in at], table).forward(self.probability)[-1])
        return scores


def fit(counted: dict[str, Counter[str]], pieces: frozenset[str], rounds: int = 3) -> LanguageModel:
    """Learns piece probabilities from the words of each language."""
    languages = sorted(counted)
    numbered = sorted(pieces)
    counts = [counted[lang] for lang in languages]
    words = sorted(set().union(*counts))
    weight = np.array([[c[w] for c in counts] for w in words], float).reshape(len(words), len(languages))
    probability = np.full((len(numbered) + 1, len(languages)), 1 / (len(numbered) + 1))
    table = PieceTable(numbered)
    lattices = [(at, Lattice([words[i] for i in at], table)) for at in _by_length(words) if len(at)]
    for _ in range(rounds):
        expected = sum((lat.expected_counts(probability, weight[at]) for at, lat in lattices), np.zeros_like(probability))
        probability = np.maximum(expected / np.maximum(expected.sum(axis=0), 1), FLOOR)
        probability[0] = FLOOR
    return LanguageModel(languages, numbered, probability)


def learn(
    docs: DataFrame, vocabulary_path: str | None = None, rows_per_language: int = 300
) -> LanguageModel:
    """A model from the rows of `docs` that have a `lang`. Of each language the
    `rows_per_language` different texts with the smallest hashes are read, whole. The
    driver gets the counts of their words."""
    labelled = docs.select("text", "lang", F.xxhash64("text").alias("_h")).filter("lang is not null and text is not null")
    keys = labelled.select("lang", "_h").distinct()
    # First within parts of a language, so that no task gets all of a frequent one.
    for group in (["lang", F.pmod("_h", F.lit(SAMPLE_PARTS))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("_h"))
        keys = keys.withColumn("_rank", rank).filter(F.col("_rank") <= rows_per_language).drop("_rank")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found = Counter(words_of(text.as_py()))
                columns = [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    chosen = labelled.join(F.broadcast(keys), ["lang", "_h"], "left_semi").dropDuplicates(["lang", "_h"]).select("lang", "text")
    counted: dict[str, Counter[str]] = {r["lang"]: Counter() for r in keys.select("lang").distinct().collect()}
    for r in chosen.mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n")).collect():
        counted[r["lang"]][r["word"]] = r["n"]
    return fit(counted, vocabulary(vocabulary_path))


class Detector:
    """A model with the scores of the words it met lately."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = PieceTable(model.pieces)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)))

    def detect(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """The language and score of each text."""
        cut = [words_of(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        if new := sorted({w for words in cut for w in words if w not in self.known}):
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, self.model.word_scores(new, self.table)])
        return [self._best(words) for words in cut]

    def _best(self, words: list[str]) -> tuple[str, float]:
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        total = self.scores[list(map(self.known.__getitem__, words))].sum(axis=0)
        posterior = np.exp(total - total.max())
        best = int(posterior.argmax())
        return self.model.languages[best], float(posterior[best] / posterior.sum())


def language_column(text: Column, model: LanguageModel) -> Column:
    """A struct of the predicted language and its score."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        detector = Detector(model)
        for texts in batches:
            found = [x for run in text_runs(texts) for x in detector.detect(run)]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
            )

    return of(text)


def identify_languages(docs: DataFrame, held_out: Column, vocabulary_path: str | None = None) -> DataFrame:
    """`doc_id`, `held_out`, `lang_pred` and `score` of every document. Rows
    for which `held_out` is true are never learned from."""
    model = learn(docs.filter(~held_out), vocabulary_path)
    found = docs.select("doc_id", held_out.alias("held_out"), language_column(F.col("text"), model).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
