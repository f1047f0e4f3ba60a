"""Words, substrings and shingles of whole Arrow text columns as NumPy arrays of 64-bit hashes.

The functions work on the UTF-8 bytes of many rows at once. Sums of byte codes times powers of
an odd base give the hash of any byte range from two lookups, so no Python object is made for a
word. Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; it bounds the size of temporary arrays (a longer single text is handled alone).
CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole result."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_CODES = _CODES[_LOWER]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true for the bytes of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes of words that white space (blank, tab to carriage return) separates.
BLANK_SEPARATED = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Letters, digits and every byte of a character beyond ASCII.
WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _powers[:] = [
            np.multiply.accumulate(np.where(np.arange(size) > 0, np.uint64(base), np.uint64(1)))
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _powers[0], _powers[1]


class Texts(NamedTuple):
    """Bytes of a run of rows; row i holds data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Words in text order: row, byte range and a prefix sum from which ranges are hashed."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the words, or of other byte ranges; equal bytes give equal hashes."""
        start, end = self.start if start is None else start, self.end if end is None else end
        inverse = _power_tables(len(self.sums))[1]
        return mix((self.sums[end] - self.sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's rows in runs of at most ``limit`` bytes (or of a single longer text)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield Texts(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def split_words(texts: Texts, word_bytes: np.ndarray = BLANK_SEPARATED, lower: bool = True) -> Words:
    """All words of the texts: longest runs of word bytes; ``lower`` hashes A-Z as a-z."""
    data, bounds = texts.data, texts.bounds
    inside = word_bytes[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    codes = (_LOWER_CODES if lower else _CODES)[data]
    codes *= _power_tables(len(data) + 1)[0][: len(data)]
    np.cumsum(codes, out=sums[1:])
    return Words(np.searchsorted(bounds, start, side="right") - 1, start, end, sums)


def shingles(texts: Texts, width: int, word_bytes: np.ndarray = BLANK_SEPARATED) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of ``width`` words as 64-bit values, and where those of each row begin.

    A row with fewer words has its whole sequence as one shingle, a row without words none. The top
    byte counts down with the shingle's length in bytes, so that in ascending order the longest
    shingles, which hardly ever repeat by chance, come first.
    """
    words = split_words(texts, word_bytes)
    hashes, size = words.hashes(), words.end - words.start
    n = np.bincount(words.row, minlength=len(texts))
    first = np.concatenate(([0], np.cumsum(n)))
    heads = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    begin = np.concatenate(([0], np.cumsum(heads)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], heads)
    length = np.repeat(np.minimum(n, width), heads)
    value, total = length.astype(np.uint64), np.zeros(len(at), dtype=np.int64)
    hashes, size = np.append(hashes, np.zeros(width, np.uint64)), np.append(size, np.zeros(width, np.int64))
    for k in range(width):
        there = length > k
        value = mix(value * np.uint64(_BASE) + np.where(there, hashes[at + k], np.uint64(0)))
        total += np.where(there, size[at + k], 0)
    rank = (255 - np.minimum(total, 255)).astype(np.uint64)
    return (rank << np.uint64(56)) | (value >> np.uint64(8)), begin
