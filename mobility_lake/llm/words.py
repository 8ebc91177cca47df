"""Word arithmetic over Arrow batches of text: positions, 64-bit hashes and runs of words.

A word is a run of bytes other than space and the controls tab to carriage return. Everything
here works on whole NumPy arrays, one slice of documents at a time, so that a task's memory is
bounded by the slice (or by its longest document) and no Python code runs per word.

Texts, words and runs of words are compared by 64-bit hashes. Two different ones collide with a
chance of about 1 in 2**64 per pair compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(20_210_607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power_table(sign: int, size: int) -> np.ndarray:
    """Powers of the hash base (or of its inverse modulo 2**64), at least ``size`` of them."""
    if len(_powers[sign]) < size:
        size = max(size, 2 * len(_powers[sign]))
        factor = np.full(size, _BASE if sign > 0 else pow(_BASE, -1, 1 << 64), np.uint64)
        factor[0] = 1
        _powers[sign] = np.cumprod(factor)
    return _powers[sign]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly (a one-to-one mapping)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every span ``codes[start:end]``; equal spans hash alike wherever they stand."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(1, len(codes))[: len(codes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_table(-1, len(codes) + 1)[start])


@dataclass
class Words:
    """The words of a slice of documents.

    ``data`` holds the documents' bytes end to end, ``bounds`` where each begins (and the end),
    ``start`` and ``end`` each word's bytes, ``hashes`` its hash, and ``first`` the number of
    words before each document (and in all).
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of ``length`` consecutive words of one document."""
        n = len(self.hashes)
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        left = np.repeat(self.first[1:], self.counts) - np.arange(n)
        start = np.flatnonzero(left >= length)
        return start, span_hashes(self.hashes, start, start + length)


def find_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Words of the documents ``data[bounds[i]:bounds[i + 1]]``; ``lower`` folds A-Z first."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    begins = inside[1:] & change
    ends = inside[:-1] & change
    cuts = bounds[1:-1]
    touching = cuts[inside[cuts] & inside[cuts + 1]]  # words that only a document's end separates
    begins[touching] = True
    ends[touching] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, bounds, start, end, span_hashes(_BYTE_CODES[data], start, end), np.searchsorted(start, bounds))


def text_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each stretch of bytes."""
    return span_hashes(_BYTE_CODES[data], start, end)


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, past the last row, bytes, bounds) of slices of about ``limit`` bytes; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, to, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to
