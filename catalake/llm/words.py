"""Word splitting and hashing of whole Arrow string columns, without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Hashes are 64 bits wide and depend on the word's bytes alone, so they agree across tasks,
machines and runs. Two different words (or runs of words) share a hash with a chance near 2**-58.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Text is processed in slices of about this many bytes, which bounds the working memory of a task."""

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """The finalizer of splitmix64: spreads every input bit over the whole 64-bit word."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the multiplier and of its inverse, modulo 2**64; kept for the next slice."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        made = []
        for base in (_MULTIPLIER, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = tuple(made)
    return _powers


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``most`` bytes of text each; a longer text is a range of its own."""
    ends = text_buffers(texts)[1][1:]
    at, n = 0, len(texts)
    while at < n:
        base = ends[at - 1] if at else text_buffers(texts)[1][0]
        to = max(at + 1, int(np.searchsorted(ends, base + most, side="right")))
        yield at, to
        at = to


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and row offsets behind a string array without nulls."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), starts.astype(np.int64)


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, starts, ends, first): word i covers bytes[starts[i]:ends[i]], row r has the words
    first[r] to first[r + 1]."""
    data, offsets = text_buffers(texts)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    space = _SPACE[data]
    before, after = np.empty_like(space), np.empty_like(space)
    before[0] = after[-1] = True
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    word = ~space
    starts = np.flatnonzero(word & before)
    return data, starts, np.flatnonzero(word & after) + 1, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): one hash per word, and where each row's words begin. ``fold_case`` hashes
    A-Z like a-z; other letters are left as they are."""
    data, starts, ends, first = word_spans(texts)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    powers, inverses = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_FOLDED if fold_case else _BYTE)[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts]), first


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words (row borders are the caller's concern)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    factor = 1
    for i in range(length):
        out += hashes[i : i + n] * np.uint64(factor)
        factor = factor * _MULTIPLIER % (1 << 64)
    return mixed(out)


def without_nulls(column: pa.Array) -> pa.Array:
    """The string column with null texts as empty ones."""
    return column.fill_null("") if column.null_count else column
