"""Vectorised word, line and shingle hashing over Arrow text columns.

Texts are read as one byte array per slice of a batch, so the work per byte is a
few numpy operations instead of a Python call per word. A word is a run of bytes
other than the ASCII white space 0x20 and 0x09-0x0D; UTF-8 continuation bytes
never fall in that set, so byte-wise splitting is exact.

Words are compared by 64-bit hashes: a polynomial over random per-byte values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_BASE = np.uint64(0xD1342543DE82EF95)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    out = hashes ^ (hashes >> np.uint64(32))
    out *= _MIX
    out ^= out >> np.uint64(29)
    out *= _BASE
    out ^= out >> np.uint64(32)
    return out


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes as one array, and each text's start in it (one more entry for the end). Nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def segment_hashes(values: np.ndarray, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each segment of ``data`` from one start to the next; ``values`` maps a byte to its term (0: ignored)."""
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    bounds = np.append(starts, len(data))
    powers = np.full(max(1, int(np.diff(bounds).max())), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        own = bounds[first:last + 1]
        place = np.arange(own[-1] - own[0]) - np.repeat(own[:-1] - own[0], np.diff(own))
        terms = values[data[own[0]:own[-1]]] * powers[place]
        out[first:last] = np.add.reduceat(terms, own[:-1] - own[0])
        first = last
    return mix(out)


@dataclass
class Words:
    """Words of several texts: hashes, byte spans, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    word = ~_IS_SPACE[data]
    opens, closes = word.copy(), word.copy()
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens[1:] &= ~word[:-1] | edge[1:-1]
    closes[:-1] &= ~word[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    values = _BYTE_VALUE[_LOWER] if lower else _BYTE_VALUE.copy()
    values[_IS_SPACE] = 0
    return Words(segment_hashes(values, data, starts), starts, ends, np.searchsorted(starts, offsets), data, offsets)


def line_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the lines of every text that hold at least one byte before their line end."""
    start = np.zeros(len(data) + 1, bool)
    start[offsets] = True
    start[1:] |= data == 10
    starts = np.flatnonzero(start[:-1])
    values = _BYTE_VALUE.copy()
    values[10] = 0
    return starts, segment_hashes(values, data, starts)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether those words lie in one text."""
    hashes, n = words.hashes, len(words.hashes)
    out = np.zeros(n, np.uint64)
    for step in range(size):
        out[:max(0, n - step)] += hashes[step:]
        out = mix(out)
    whole = np.ones(n, bool)
    for step in range(1, size):
        at = words.firsts[1:] - step
        whole[at[at >= words.firsts[:-1]]] = False
    return out, whole
