"""Texts as byte arrays: words, hashes and shingles of many documents at once.

Operators that work on every word of every document run inside Arrow-batched
tasks.  The helpers here treat a slice of a batch as one byte array and find
and hash all of its words with a few NumPy passes, so no Python code runs per
word.  Words are runs of characters other than space, tab, newline, vertical
tab, form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES * 2)
            steps = np.full(size, _BASE, np.uint64)
            back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values whose bits all depend on each other."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class TextSlice:
    """Consecutive documents of a batch: their bytes end to end, and where each starts."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The documents of a string column in slices of about ``slice_bytes``; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + slice_bytes, "right")) - 1)
        to = min(to, len(column))
        yield TextSlice(at, raw[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


@dataclass
class Words:
    """All words of a slice in order: byte span and the document's place in the slice."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    counts: np.ndarray


def find_words(part: TextSlice) -> Words:
    inside = _IS_WORD[part.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[part.bounds] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    firsts = np.searchsorted(starts, part.bounds)
    counts = np.diff(firsts)
    return Words(starts, ends, np.repeat(np.arange(len(part)), counts), counts)


def running_hash(data: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any span."""
    up, _ = _powers.upto(len(data))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(codes[data] * up, out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes give equal hashes wherever they stand."""
    _, down = _powers.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingles(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each one's document.

    A document with fewer words has its whole sequence as its only shingle;
    one without words has none.
    """
    ends = np.cumsum(words.counts)
    width = np.minimum(size, words.counts)
    many = np.where(words.counts > 0, words.counts - width + 1, 0)
    doc = np.repeat(np.arange(len(many)), many)
    first = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(ends - words.counts, many)
    out = np.zeros(len(doc), np.uint64)
    each = width[doc]
    for k in range(size):
        have = k < each
        word = hashes[np.minimum(first + k, len(hashes) - 1)] if len(hashes) else hashes
        out = np.where(have, mix(out + np.uint64(k + 1)) ^ word, out)
    return mix(out), doc


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans' bytes, with A-Z lower-cased, as an Arrow string column."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    where = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LOWER[data[where]])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers).cast(pa.string())
