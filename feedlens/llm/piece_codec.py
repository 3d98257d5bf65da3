"""Encoding and decoding with a SentencePiece vocabulary.

The tokenizer is rebuilt on the `tokenizers` library from the model file: its
normaliser, the marker that stands for a space, the scores and the byte
fallback. Unigram models keep their scores; for byte-pair models the scores
give the merge order.

No piece has a marker after another character, so text falls into independent
units that start at a marker. Each distinct unit of a batch is encoded once.
The SentencePiece library encodes the same units, and its ids are taken where
the two differ, so the result always equals the library's own.

A null text is empty and has no ids. The encoding is reversible: text that
holds the marker character itself comes back with a space in its place.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from feedlens.llm.piece_vocabulary import BPE, BYTE, CONTROL, UNKNOWN, PieceModel, model_bytes, parse_model
from feedlens.llm.staging import text_runs

MARK = "▁"
UNIT = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
KNOWN_UNITS = 150_000
UNITS_AT_ONCE = 2_000
THREADS = 2  # of each Python process; a host runs one process per task


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs of pieces in the order in which they merge: by the score of the
    piece that they give."""
    ids = {p: i for i, p in enumerate(model.pieces) if model.kinds[i] not in (UNKNOWN, CONTROL, BYTE)}
    pairs = [
        (-model.scores[i], ids[piece[:cut]], ids[piece[cut:]], piece[:cut], piece[cut:])
        for piece, i in ids.items()
        for cut in range(1, len(piece))
        if piece[:cut] in ids and piece[cut:] in ids
    ]
    return [pair[3:] for pair in sorted(pairs)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The model's tokenizer for units in which the marker already stands for
    spaces."""
    unknown = model.pieces[model.unknown]
    fallback = BYTE in model.kinds
    if model.model_type == BPE:
        vocab = {p: i for i, p in enumerate(model.pieces)}
        core = models.BPE(vocab, _merges(model), unk_token=unknown, fuse_unk=True, byte_fallback=fallback)
    else:
        core = models.Unigram(list(zip(model.pieces, model.scores)), model.unknown, byte_fallback=fallback)
    tokenizer = Tokenizer(core)
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), decoders.Strip(" ", 1, 0)]
    )
    return tokenizer


def build_normalizer(model: PieceModel) -> normalizers.Normalizer:
    """What happens to a text before it is cut into units."""
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    return normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])


class PieceCodec:
    """Encoder and decoder for one model, with the units it met lately."""

    def __init__(self, data: bytes):
        self.model = parse_model(data)
        if any(MARK in p.lstrip(MARK) for p in self.model.pieces):
            raise ValueError("the vocabulary has pieces that span words")
        self.tokenizer = build_tokenizer(self.model)
        self.normalizer = build_normalizer(self.model)
        self.plain = not self.model.character_map and not self.model.trim_spaces
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.raw = [
            bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(MARK, " ").encode()
            for p, kind in zip(self.model.pieces, self.model.kinds)
        ]
        self.corrected = 0
        self.forget()

    def forget(self) -> None:
        """Frees the units met so far."""
        self.units: dict[str, int] = {}
        self.ids = array("i")
        self.ends = array("q", [0])

    def _learn(self, units: list[str]) -> None:
        """Encodes new units in one multithreaded batch and checks them."""
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        known = [i for i, u in enumerate(units) if u != MARK and self.model.dummy_prefix and self.plain]
        expected = self.reference.encode([units[i][1:].replace(MARK, " ") for i in known], num_threads=1)
        for i, ids in zip(known, expected):
            if coded[i] != ids:
                coded[i] = ids
                self.corrected += 1
        self.units.update(zip(units, range(len(self.units), len(self.units) + len(units))))
        self.ids.extend(chain.from_iterable(coded))
        self.ends.extend(accumulate(map(len, coded), initial=self.ends.pop()))

    def _cut(self, text: str) -> list[str]:
        single = "  " not in text and text[:1] != " " and text[-1:] != " "  # each space stands between two words
        if self.plain and self.model.dummy_prefix and text and single and MARK not in text:
            return (MARK + text.replace(" ", f" {MARK}")).split(" ")
        text = self.normalizer.normalize_str(text)
        return UNIT.findall(MARK + text if self.model.dummy_prefix and text else text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.units) > KNOWN_UNITS:
            self.forget()
        cut = list(map(self._cut, texts))
        new = sorted({u for units in cut for u in units if u not in self.units})
        for i in range(0, len(new), UNITS_AT_ONCE):
            self._learn(new[i : i + UNITS_AT_ONCE])
        known, ends, out = np.array(self.ids, np.int32), np.array(self.ends), []
        for units in cut:
            at = np.fromiter(map(self.units.__getitem__, units), np.int64, len(units))
            sizes = ends[at + 1] - ends[at]
            starts = np.cumsum(sizes) - sizes
            out.append(known[np.arange(sizes.sum()) + np.repeat(ends[at] - starts, sizes)])
        return out

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of ids."""
        return [self._text(i.tolist()) for i in ids]

    def _text(self, ids: list[int]) -> str:
        try:
            return b"".join(map(self.raw.__getitem__, ids)).decode().removeprefix(" ")
        except UnicodeDecodeError:  # byte pieces that are no text
            return self.tokenizer.decode(ids, skip_special_tokens=False)


@cache
def _codec(data: bytes) -> PieceCodec:
    os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))  # read when the first batch is encoded
    return PieceCodec(data)


def encode_column(text: Column, model_path: str | None = None) -> Column:
    """The token ids of a text column."""
    data = model_bytes(model_path)

    @F.arrow_udf("array<int>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(data)
        for texts in batches:
            ids = [coded for run in text_runs(texts) for coded in codec.encode(run)]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
        codec.forget()  # the worker process may serve other tasks next

    return of(text)


def decode_column(ids: Column, model_path: str | None = None) -> Column:
    """The text of a column of token ids; null gives an empty text."""
    data = model_bytes(model_path)

    @F.arrow_udf("string")
    def of(lists: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        return pa.array(_codec(data).decode(np.split(lists.flatten().to_numpy(), ends)[:-1]), pa.string())

    return of(ids)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """`doc_id`, `n_tokens` and `token_ids` of every document."""
    coded = docs.select("doc_id", encode_column(F.col("text"), model_path).alias("token_ids"))
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids")


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """`encode_documents` with `decoded_sha256`, the digest of the text that
    the ids decode to."""
    coded = encode_documents(docs, model_path)
    return coded.withColumn("decoded_sha256", F.sha2(decode_column(F.col("token_ids"), model_path).cast("binary"), 256))
