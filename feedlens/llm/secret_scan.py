"""Secrets in text, and their removal.

Three patterns find assignments of passwords and tokens, cloud access keys and
long hexadecimal strings. They miss secrets of other shapes, so a second step
looks at the words after a sensitive word ("bearer", "credential", ...) and
measures how new each is: the bytes that it adds to a zstandard frame of the
surrounding text, compressed with a dictionary of common identifiers. Words
and identifiers add little; random keys add most of their length and are
reported as `novel`. The search goes on after each secret found, and key text
that is wrapped over several lines is measured as a whole and reported line by
line, so a private key is followed to its end.

A null text is empty. Offsets count code points; ends are exclusive. Texts are
searched whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# Words that announce a secret which the patterns above do not cover.
SENSITIVE_WORDS = ("bearer", "authorization", "credential", "private", "passphrase", "signature", "access_key",
                   "auth_", "client_", "pwd", "secret", "token", "password", "apikey", "api_key", "api-key")
KEY_HEADER = r"private key[a-z\x20]{0,40}-----(?:(?:\s|\\r|\\n)+[a-z-]+:[^\\\n]*)+"  # an encrypted key starts after such lines
SENSITIVE = re.compile("|".join([KEY_HEADER, *map(re.escape, SENSITIVE_WORDS)]), re.ASCII | re.IGNORECASE)
REACH = 60  # characters after a sensitive word or a secret in which a candidate may start
LEAST = 16  # characters of a candidate
WRAPPED = 60  # characters from which a candidate may be the first line of a longer one
NEXT_LINE = re.compile(
    r"""["',\x20\t]*(?:\r?\n|\\r\\n|\\n)["'\x20\t]*(?!-----)([A-Za-z0-9+/_=-]+)(?=["',\x20\t]*(?:[\\\r\n]|$))"""
)
AROUND = 200  # characters of surrounding text on either side
NOVEL_SHARE = 0.7  # added bytes per candidate byte from which it counts as random

# Identifiers and phrases that are common in code and settings files.
IDENTIFIERS = """
access account address algorithm application argument array async await authorization base64 bearer boolean buffer
bytes callback certificate char class client client_id client_secret collection column config configuration connection
const constructor content content-type context controller cookie count create credentials data database default delete
description development directory document domain element enable encoding endpoint environment error event example
exception export expires false field file filename format function get_token handler hash header host http https
identifier import index initialize instance integer interface internal issuer iterator json key keyboard language length
library localhost location logger manager message metadata method middleware migration model module name namespace node
null number object option output package parameter parse password path pattern payload permission placeholder port
prefix primary private private_key process production profile property protocol provider proxy public public_key query
queue random reference refresh_token regex register repository request required resource response result return role
route schema script secret select self server service session setting signature source string struct subject
template test thread timestamp token token_type transaction undefined update upload user username value variable
version warning widget window wrapper www 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""


@cache
def _compressor(identifiers: str) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_checksum=False)


def novelty(text: str, start: int, end: int, identifiers: str = IDENTIFIERS) -> float:
    """Compressed bytes that text[start:end] adds to its surroundings, per
    byte of its own."""
    around = (text[max(0, start - AROUND) : start] + text[end : end + AROUND]).encode()
    own = text[start:end].encode()
    size = _compressor(identifiers).compress
    return (len(size(around + b"\n" + own)) - len(size(around + b"\n"))) / len(own)


@cache
def _candidate(least: int) -> re.Pattern:
    """Runs of key characters with a digit and a letter."""
    return re.compile(
        r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{%d,}" % least
    )


class Covered:
    """The union of spans, for quick tests of whether another one touches it."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end) - 1
        return before >= 0 and self.ends[before] > start


def _lines(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The spans of a candidate and of the lines on which it goes on: lines of
    the same length and a shorter last one."""
    lines = [(start, end)]
    width = end - start - (text[max(0, start - 1) : start + 1] == "\\n")  # the n of a written-out line break
    while width >= WRAPPED and (m := NEXT_LINE.match(text, lines[-1][1])) and len(m[1]) <= width:
        if len(m[1]) == width:
            lines.append(m.span(1))
            continue
        if len(lines) > 1 or m[1].endswith("=") or text[m.end() : m.end() + 20].lstrip("\\rn\r\n\"', ").startswith("-----"):
            lines.append(m.span(1))
        break
    return lines


def find_secrets(
    text: str | None, identifiers: str = IDENTIFIERS, reach: int = REACH, least: int = LEAST
) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets by start, then kind. Novel strings count
    from `least` characters on, and if they start within `reach` characters after a
    sensitive word or another secret. The time grows with the length of the text."""
    text = text or ""
    lower = text.lower()
    found = []
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(word in lower for word in SENSITIVE_WORDS):
        taken = Covered([(start, end) for _, start, end in found])
        announced = [m.end() for m in SENSITIVE.finditer(text)] + [end for kind, _, end in found if kind == "assign"]
        search = _candidate(least).search
        seen, m = 0, search(text)
        for near in sorted(announced):
            seen, last = max(near, seen), near + reach
            while m:
                if m.start() < seen:
                    m = search(text, seen)
                    continue
                if m.start() > last:  # it stays the next candidate for later words
                    break
                lines = _lines(text, *m.span())
                seen = lines[-1][1]
                free = [(a, b) for a, b in lines if not taken.touches(a, b)]
                if not free or novelty(text, m.start(), seen, identifiers) >= NOVEL_SHARE:
                    found += [("novel", a, b) for a, b in free]
                    last = seen + reach
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secrets_column(text: Column, identifiers: str = IDENTIFIERS) -> Column:
    """All secrets of a text column as an array of kind, start and end."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py(), identifiers)] for t in texts], kind
        )

    return of(text)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Per document the secrets by kind, a digest of the pattern matches and
    the list of all spans as kind:start:end."""
    spans = docs.select("doc_id", secrets_column(F.col("text")).alias("_spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("bigint")

    def told(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return spans.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS if kind != "novel"],
        F.sha2(told(F.filter("_spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        told(F.col("_spans")).alias("spans"),
        count("novel").alias("n_novel"),
    )


def redact(text: Column, placeholder: str = "[secret]", identifiers: str = IDENTIFIERS) -> Column:
    """The text with each secret, or run of overlapping ones, replaced. Null
    stays null."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            value, pieces, at = t.as_py(), [], 0
            for _, start, end in find_secrets(value, identifiers):
                if start >= at:
                    pieces += [value[at:start], placeholder]
                at = max(at, end)
            out.append(value if not pieces else "".join(pieces) + value[at:])
        return pa.array(out, pa.string())

    return of(text)
