"""Reading a SentencePiece model file.

The file is a protocol-buffer message. Only the fields that a tokenizer needs
are read: the pieces with their scores and kinds, the model type and the
normaliser's settings.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass
class PieceModel:
    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    model_type: int = UNIGRAM
    character_map: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True

    @property
    def unknown(self) -> int:
        return self.kinds.index(UNKNOWN)


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a message."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        tag, at = number(at)
        wire = tag & 7
        if wire == 0:
            value, at = number(at)
        else:
            size, at = number(at) if wire == 2 else ({1: 8, 5: 4}[wire], at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


def parse_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append(piece[1].decode())
            model.scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
            model.kinds.append(piece.get(3, NORMAL))
        elif number == 2:
            model.model_type = dict(_fields(value)).get(3, UNIGRAM)
        elif number == 3:
            rules = dict(_fields(value))
            model.character_map = rules.get(2, b"")
            model.dummy_prefix = bool(rules.get(3, 1))
            model.trim_spaces = bool(rules.get(4, 1))
    return model


def model_bytes(path: str | None = None) -> bytes:
    """The model file at `path`, or the default one in TOKENIZER_DIR. It is
    read where the job is planned; a vocabulary has a fixed, small size, so
    tasks get its bytes with their code."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as f:
        return f.read()
