"""Vectorised word hashing for batches of documents.

A word is a run of characters other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return). Batches are
read as UTF-8 bytes and handled half a megabyte at a time, so memory stays
bounded whatever the batch size; only a single longer text is held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: White space characters by byte value.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a 64-bit Murmur hash)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = _powers(_BASE, 1 << 16)
    down = _powers(_INVERSE, 1 << 16)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n >= len(cls.up):
            cls.up, cls.down = _powers(_BASE, 2 * n), _powers(_INVERSE, 2 * n)
        return cls.up, cls.down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; equal bytes hash alike."""
    up, down = _Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Some consecutive documents of a batch.

    ``data`` holds their bytes, ``bounds`` the n + 1 offsets of the texts in
    it. ``starts`` and ``ends`` delimit the words in text order; document i has
    the words ``first[i]:first[i + 1]``.
    """

    rows: slice
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.n_words)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string or binary column; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return bounds.astype(np.int64), np.frombuffer(data or b"", np.uint8)


def blocks(column: pa.Array, lower: bool = False, size: int = BLOCK_BYTES, between: np.ndarray = SPACE) -> Iterator[Block]:
    """Split a text column into blocks of about ``size`` bytes with their words.

    ``between`` marks the byte values that stand between words.
    """
    if not len(column):
        return
    bounds, data = texts_of(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        part = data[bounds[row] : bounds[stop]]
        if lower:
            part = LOWER[part]
        edges = bounds[row : stop + 1] - bounds[row]
        inside = ~between[part]
        before = np.zeros(len(part), bool)
        before[1:] = inside[:-1]
        inner = edges[:-1][edges[:-1] < len(part)]
        begins = inside & ~before
        begins[inner] |= inside[inner]
        after = np.ones(len(part), bool)
        after[:-1] = begins[1:] | ~inside[1:]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(inside & after) + 1
        yield Block(slice(row, stop), part, edges, starts, ends, np.searchsorted(starts, edges))
        row = stop


def shingles(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word windows of a block and n + 1 window offsets by document.

    A document with fewer than n words, but at least one, has its whole word
    sequence as its only window.
    """
    words, counts = block.hashes(), block.n_words
    windows = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(windows)])
    owner = np.repeat(np.arange(len(counts)), windows)
    at = np.arange(first[-1]) - first[:-1][owner] + block.first[:-1][owner]
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        held = k < counts[owner] if (counts < n).any() else slice(None)
        out[held] = mix(out[held] + words[at[held] + k] + np.uint64(k + 1)) if k else words[at[held]]
    return out, first


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` neighbouring words, from the words' hashes.

    Runs go on from one document to the next; the caller leaves those out.
    """
    up, down = _Powers.upto(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    count = max(0, len(words) - n + 1)
    return mix((sums[n : n + count] - sums[:count]) * down[:count] + np.uint64(n))
