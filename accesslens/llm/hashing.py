"""Vectorised word and n-gram fingerprints of Arrow string batches.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``.  Words are
located and hashed over the whole character buffer of a batch at once, so no
Python object is made per word.  The hashes are polynomials modulo 2**64 over
random byte values, followed by a bit mixer; they are the same on every machine.
"""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)          # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
# 0 separator, 1 ASCII letter, 2 other ASCII, 3 apostrophe or part of a longer character
_CLASSES = np.full(256, 3, np.uint8)
_CLASSES[:128] = 2
_CLASSES[[*range(65, 91), *range(97, 123)]] = 1
_CLASSES[ord("'")] = 3
_CLASSES[_SEPARATOR] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next batch of the worker."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 1 << 24:
            _powers[int(base)] = known
    return known[:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective 64-bit scrambler; different seeds give unrelated functions."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a string column; null rows count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    chars = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return chars[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20):
    """The batch in runs of rows whose texts have about ``max_bytes`` together (one row at least)."""
    _, offsets = string_buffers(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system; Spark keeps Python workers, and what they hold, between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


class Words:
    """The words of each text of a batch: byte spans, hashes and each text's range of words.

    ``lower`` ignores the case of ASCII letters; ``cut`` also ends a word between
    a letter below U+0100 and any other ASCII character except the apostrophe.
    """

    def __init__(self, column: pa.Array, lower: bool = False, cut: bool = False):
        chars, offsets = string_buffers(column)
        if lower:
            chars = _LOWER[chars]
        inside = np.zeros(len(chars) + 1, bool)
        np.logical_not(_SEPARATOR[chars], out=inside[:-1])
        first = inside[:-1].copy()
        first[1:] &= ~inside[:-2]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[heads] = inside[heads]
        last = inside[:-1] & ~inside[1:]
        tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        last[tails] = inside[tails]
        if cut and len(chars):
            kind = _CLASSES[chars]
            latin = np.flatnonzero((chars[:-1] == 0xC3) & (chars[1:] & 0xDF != 0x97))  # the letters from U+00C0 to U+00FF
            kind[latin] = kind[latin + 1] = 1
            joint = kind[1:] * kind[:-1] == 2
            first[1:] |= joint
            last[:-1] |= joint
        self.chars, self.offsets = chars, offsets
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        #: words of text i are bounds[i] .. bounds[i + 1]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        step = 1 << 20  # characters whose sums are held at once
        at = 0
        while at < len(self.starts):
            base = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, base + step, "right")))
            piece = self.chars[base:self.ends[to - 1]]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[piece] * powers(_BASE, len(piece)), out=sums[1:])
            begin, end = self.starts[at:to] - base, self.ends[at:to] - base
            out[at:to] = (sums[end] - sums[begin]) * powers(_BASE_INVERSE, len(piece))[begin]
            at = to
        return mix(out)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def ngram_hashes(words: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """One hash per run of ``n`` consecutive values (empty when there are fewer)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, seed, np.uint64)
    values = mix(words, seed)
    if n <= 8:
        for k in range(n):
            total *= _BASE
            total += values[k:len(values) - n + 1 + k]
        return mix(total)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * powers(_BASE_INVERSE, len(words))[:len(total)])
