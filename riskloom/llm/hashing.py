"""Vectorised hashing of words over Arrow text columns.

A word is a run of ASCII letters, digits and bytes of non-ASCII characters, in
lower case. Columns are worked through in slices, so memory stays bounded
however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 250_000
BASE = 0x9E3779B97F4A7C15 | 1
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Map scrambled 64-bit values to the open interval (0, 1)."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def text_slices(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, row offsets) for slices of about 250 KB; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(len(texts), max(row + 1, end), row + 60_000)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = WORD_BYTE[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def running_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of an integer array, from which ``between`` reads any span."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=total[1:])
    return total


def between(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span, the same wherever the span stands."""
    back = powers(pow(BASE, -1, 2**64), len(running))
    return mix((running[ends] - running[starts]) * back[starts])


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, index of each row's first word) slice by slice."""
    for row, data, offsets in text_slices(texts):
        starts, ends, at = word_bounds(data, offsets)
        yield row, between(running_hash(data), starts, ends), at


def shingles(words: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the row of each.

    A row with fewer words has one shingle of all its words; a row without words has none.
    """
    counts = np.diff(at)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    rows = np.repeat(np.arange(len(counts)), runs)
    starts = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + at[rows]
    ends = np.minimum(starts + width, at[rows + 1])
    return between(running_hash(words), starts, ends), rows
