"""Hashes of words, word shingles and MinHash signatures, computed over whole Arrow batches of texts.

A word is a run of bytes other than space and the control characters tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
U64 = np.uint64
_random = np.random.Generator(np.random.PCG64(20240229))
BYTE_WEIGHTS = _random.integers(1, 1 << 64, 256, dtype=U64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_PLACE = _random.integers(1, 1 << 64, 16, dtype=U64) | U64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = {BASE: np.ones(1, U64), INVERSE: np.ones(1, U64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base, modulo 2**64."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * U64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U64(33))


class Texts(NamedTuple):
    """Consecutive texts of a batch: rows ``first`` to ``last``, their bytes, and where each begins and ends."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a column (null: empty) in chunks of about ``limit`` bytes; a longer text stands alone."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield Texts(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Hashes of all words of a chunk, their byte ranges, and the first word of each text (and the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each range, the same wherever the range lies."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_WEIGHTS[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])


def words(texts: Texts, stops: np.ndarray | None = None) -> Words:
    """All words of a chunk. ``stops``: further places, such as line starts, where counting starts anew."""
    data, bounds = texts.data, texts.bounds if stops is None else stops
    inside = ~_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = before[1:].copy()
    before = before[:-1]
    edges = bounds[bounds < len(data)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    follows = np.zeros(len(data), bool)
    follows[:-1] = after[1:]
    follows[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~follows) + 1
    return Words(spans_hash(data, starts, ends), starts, ends, np.searchsorted(starts, bounds))


def sequence_hash(hashes: np.ndarray, bounds: np.ndarray, seed: int = 0) -> np.ndarray:
    """A hash of the words of each text in their order; 0 for a text without words."""
    sums = np.zeros(len(hashes) + 1, U64)
    np.cumsum((hashes ^ _PLACE[seed]) * powers(BASE, len(hashes)), out=sums[1:])
    out = mix((sums[bounds[1:]] - sums[bounds[:-1]]) * powers(INVERSE, len(hashes) + 1)[bounds[:-1]])
    return np.where(bounds[1:] > bounds[:-1], out, U64(0))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the first run of each text.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    place = np.arange(len(hashes))
    total = np.zeros(len(hashes), U64)
    padded = np.concatenate([hashes, np.zeros(size, U64)])
    for k in range(size):
        total += np.where(place + k < ends, padded[k : k + len(hashes)] * _PLACE[k], U64(0))
    keep = (place + size <= ends) | (place == np.repeat(bounds[:-1], counts))
    runs = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(runs)])


_FACTOR = _random.integers(1, 1 << 32, 256, dtype=np.uint32) | np.uint32(1)
_FLIP = _random.integers(1, 1 << 32, 256, dtype=np.uint32)


def signatures(runs: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` MinHash values for each text; texts without shingles get the largest value."""
    out = np.full((len(bounds) - 1, size), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(bounds) > 0)
    if len(full):
        low = (runs >> U64(32)).astype(np.uint32)
        value = np.empty_like(low)
        starts = bounds[:-1][full]
        for k in range(size):
            np.bitwise_xor(low, _FLIP[k], out=value)
            np.multiply(value, _FACTOR[k], out=value)
            out[full, k] = np.minimum.reduceat(value, starts)
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key of each band of a signature; equal keys mean equal bands."""
    rows = signature.shape[1] // bands
    parts = signature[:, : bands * rows].astype(U64).reshape(len(signature), bands, rows)
    return mix((parts * _PLACE[:rows]).sum(axis=2, dtype=U64) + BYTE_WEIGHTS[:bands]).view(np.int64)


def long_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of lists, one for each pair of neighbouring bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.astype(np.int64, copy=False)))
