"""Suffix arrays by induced sorting, and repeated strings found in them.

Suffixes are S (smaller than the next one) or L (larger). The leftmost of each
run of S suffixes are sorted first: one induced pass orders the substrings
between them, their ranks form a shorter text, and that text's suffixes are
sorted in turn, here by doubling the compared length. From their order two
linear passes induce all other suffixes. Each pass goes through the buckets of
equal first symbols and moves whole buckets at a time, so the work is done on
arrays.

Suffixes are told apart up to `depth` symbols, which is all that a search for
repeats of that length needs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class SubstringHashes:
    """64-bit hashes of all substrings of a text, in constant time each."""

    def __init__(self, text: np.ndarray):
        self.inverse = np.cumprod(np.full(len(text) + 1, BASE_INVERSE, np.uint64))
        powers = np.cumprod(np.full(len(text), BASE, np.uint64))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        mixed = (text.astype(np.uint64) + np.uint64(7)) * np.uint64(0xD6E8FEB86659FD93)
        np.cumsum((mixed ^ (mixed >> np.uint64(31))) * powers, out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


class _Buckets:
    """Suffixes by first symbol, in the order in which they arrive."""

    def __init__(self, text: np.ndarray, size: int):
        self.text = text
        self.parts: list[list[np.ndarray]] = [[] for _ in range(size)]

    def add(self, suffixes: np.ndarray) -> None:
        if len(suffixes):
            first = self.text[suffixes]
            order = np.argsort(first, kind="stable")
            first, suffixes = first[order], suffixes[order]
            starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
            for symbol, start, end in zip(first[starts].tolist(), starts, [*starts[1:], len(first)]):
                self.parts[symbol].append(suffixes[start:end])

    def all(self, symbol: int) -> np.ndarray:
        parts = self.parts[symbol]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _induce(text: np.ndarray, is_s: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost S suffixes in order."""
    size = int(text.max()) + 1
    seeds, larger, smaller = _Buckets(text, size), _Buckets(text, size), _Buckets(text, size)
    seeds.add(leftmost)

    def before(suffixes: np.ndarray, s_type: bool) -> np.ndarray:
        previous = suffixes[suffixes > 0] - 1
        return previous[is_s[previous] == s_type]

    def spread(buckets: _Buckets, symbol: int, s_type: bool, last: np.ndarray) -> None:
        done = 0
        while done < len(buckets.parts[symbol]):
            wave = buckets.parts[symbol][done]
            done += 1
            buckets.add(before(wave, s_type))
        buckets.add(before(last, s_type))

    for symbol in range(size):
        spread(larger, symbol, False, seeds.all(symbol))
    for symbol in reversed(range(size)):
        spread(smaller, symbol, True, larger.all(symbol)[::-1])
    smaller.parts[0] = [np.array([len(text) - 1])]
    return np.concatenate([part for c in range(size) for part in (larger.all(c), smaller.all(c)[::-1])])


def _doubled_order(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of `names`, compared up to `depth` symbols."""
    rank, width = names.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while width < depth:
        later = np.zeros(len(rank), np.int64)
        later[: len(rank) - width] = rank[width:] + 1
        key = rank * (len(rank) + 2) + later
        order = np.argsort(key, kind="stable")
        new = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])]
        rank[order] = new
        width *= 2
        if new[-1] == len(rank) - 1:
            break
    return order


def suffix_array(text: np.ndarray, hashes: SubstringHashes, depth: int) -> np.ndarray:
    """Starts of all suffixes in order, up to `depth` symbols. The text's last
    symbol must be 0 and occur nowhere else."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = np.r_[text[change] < text[change + 1], True]
    is_s = np.repeat(rising, np.diff(np.r_[-1, change, n - 1]))
    leftmost = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    by_substring = _induce(text, is_s, leftmost)
    ordered = by_substring[np.isin(by_substring, leftmost, kind="table")] if n > 1 else by_substring
    if len(leftmost) < 2:
        return by_substring
    number = np.searchsorted(leftmost, ordered)
    ends = np.minimum(np.r_[leftmost[1:], n - 1] + 1, n)[number]
    content = hashes(ordered, ends)
    names = np.zeros(len(leftmost), np.int64)
    names[number] = np.r_[0, np.cumsum((content[1:] != content[:-1]) | (np.diff(ends - ordered) != 0))]
    return _induce(text, is_s, leftmost[_doubled_order(names, depth)])


def repeated_starts(strings: Sequence[bytes], length: int) -> list[np.ndarray]:
    """For each string, the starts of its substrings of `length` bytes that
    also start elsewhere in any of the strings, itself included."""
    sizes = np.array([len(s) for s in strings], np.int64)
    firsts = np.cumsum(sizes + 1) - sizes - 1
    text = np.frombuffer(b"\0".join(strings) + b"\0\0", np.uint8).astype(np.uint16) + 2
    text[firsts + sizes] = 1  # between strings
    text[-1] = 0
    hashes = SubstringHashes(text)
    order = suffix_array(text, hashes, length)
    fits = np.zeros(len(text), bool)
    for first, size in zip(firsts, sizes):
        fits[first : first + max(0, size - length + 1)] = True
    order = order[fits[order]]
    # The common prefix with the suffix before, in text order: whether it reaches `length`.
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    starts = np.flatnonzero(before >= 0)
    earlier = before[starts]
    reaches = hashes(starts, starts + length) == hashes(earlier, earlier + length)
    repeated = np.zeros(len(text), bool)
    repeated[starts[reaches]] = repeated[earlier[reaches]] = True
    return [np.flatnonzero(repeated[first : first + size]) for first, size in zip(firsts, sizes)]
