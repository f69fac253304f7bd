"""Words of many texts at once, as numpy arrays over one Arrow column.

A word is a run of bytes other than space and the controls 9 to 13, the same
as the pattern ``[^\\x20\\x09-\\x0D]+``.  Each word gets a 64-bit hash of its
bytes, so equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text handled at a time; the arrays need about 40 times as much.
CHUNK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15


@dataclass
class Words:
    """Words in text order.  ``first[d]`` to ``first[d + 1]`` are text d's."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray
    inverses: np.ndarray

    def hash_of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash any byte ranges; equal bytes have equal hashes."""
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about max_bytes each; a longer text is alone in its range."""
    ends = np.cumsum(np.diff(text_offsets(texts)))
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield low, high
        low = high


class WordFinder:
    """Finds and hashes the words of string columns; make one in each task."""

    def __init__(self, lower: bool = True):
        #: A random number for each byte (A-Z as a-z, if asked).
        self.table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        if lower:
            self.table[65:91] = self.table[97:123]
        self.in_word = np.ones(256, bool)
        self.in_word[[32, *range(9, 14)]] = False
        self.grow(1 << 16)

    def grow(self, n: int) -> None:
        """Powers of an odd base modulo 2**64, and their inverses."""
        self.powers, self.inverses = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
        for powers in (self.powers, self.inverses):
            powers[0] = 1
            np.cumprod(powers, out=powers)

    def __call__(self, texts: pa.Array) -> Words:
        """The words of each text; null counts as empty."""
        offsets = text_offsets(texts)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        if not len(data):
            none, nothing = np.zeros(0, np.int64), np.zeros(0, np.uint64)
            return Words(data, none, none, np.zeros(len(texts) + 1, np.int64), nothing, nothing, nothing)
        if len(data) > len(self.powers):
            self.grow(len(data))
        inside = self.in_word[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        start = inside.copy()
        start[1:] &= ~inside[:-1] | edge[1:-1]
        end = inside.copy()
        end[:-1] &= ~inside[1:] | edge[1:-1]
        start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.table[data] * self.powers[:len(data)], out=sums[1:])
        out = Words(data, start, end, np.searchsorted(start, offsets), sums[:0], sums, self.inverses)
        out.hashes = out.hash_of(start, end)
        return out


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` words within a text; also where each text's
    runs begin.  A text with fewer words gives one run of all of them."""
    h, first = found.hashes, found.first
    counts = np.diff(first)
    total = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + h[k:k + len(total)]
    kept = np.maximum(counts - size + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < size))
    kept[short] = 1
    begins = np.concatenate([[0], np.cumsum(kept)])
    at = np.repeat(first[:-1] - begins[:-1], kept) + np.arange(begins[-1])
    out = np.zeros(begins[-1], np.uint64)
    full = np.ones(begins[-1], bool)
    full[begins[short]] = False
    out[full] = total[at[full]]
    for d in short:
        value = int(counts[d])
        for x in h[first[d]:first[d + 1]].tolist():
            value = (value * BASE + x) % (1 << 64)
        out[begins[d]] = value
    return mix(out), begins


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Where each text begins in the column's bytes, and where the last ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    raw = texts.buffers()[1]
    if raw is None or not len(texts):
        return np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(raw, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
