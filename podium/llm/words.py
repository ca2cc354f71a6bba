"""Words as hashes: one Arrow pass turns a batch of texts into arrays that numpy can window over."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd multiplier for hashes of word sequences, and the mixing constants that spread their bits.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

#: By byte: whether it is ASCII white space, whether it is ASCII but no letter or digit, and the byte with A-Z lower-cased.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * MIX[0]
    h = (h ^ (h >> np.uint64(27))) * MIX[1]
    return h ^ (h >> np.uint64(31))


def parts(batch: pa.RecordBatch, column: str = "text", most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of ``most`` bytes of text or one row, so that arrays over their bytes stay small."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes.astype(np.int64)), 0
    while at < len(batch):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line end, and where each text starts."""
    texts = pc.fill_null(texts, "")
    data = np.frombuffer("\n".join([*texts.to_pylist(), ""]).encode(), np.uint8)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    return data, np.cumsum(sizes) - sizes


def word_bounds(data: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of every word; ``data`` ends in white space."""
    full = ~apart[data]
    edge = np.flatnonzero(np.diff(full, prepend=False))
    return edge[::2], edge[1::2]


@functools.lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``STEP`` and of its inverse, modulo 2**64."""
    back = np.uint64(pow(int(STEP), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, x)])) for x in (STEP, back))


def word_hashes(texts: pa.Array, lower: bool = False, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of every text, and the word count of each text.

    Words are runs of anything but ASCII white space, or of anything but the
    bytes that ``apart`` marks. NULL has no words. ``lower`` lower-cases A-Z first.
    """
    data, begins = joined(texts)
    if lower:
        data = LOWER[data]
    start, end = word_bounds(data, apart)
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    # A word's hash is its polynomial in STEP: a difference of running sums, shifted to the word's start.
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])])
    return mixed((sums[end] - sums[start]) * down[start]), np.diff(np.searchsorted(start, np.append(begins, len(data))))


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each position on; shorter by n - 1 than ``words``."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    size = len(words) - n + 1
    h = words[:size].copy()
    for i in range(1, n):
        h *= STEP
        h += words[i:i + size]
    return mixed(h)


def within_text(counts: np.ndarray, n: int) -> np.ndarray:
    """For each position where ``n`` words follow in the batch, whether they belong to one text."""
    of_text = np.repeat(np.arange(len(counts)), counts)
    return of_text[: max(0, len(of_text) - n + 1)] == of_text[n - 1:]


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each run of ``width`` values, by doubling."""
    out, span = values, 1
    while span * 2 <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return pick(out[: len(out) - rest], out[rest:]) if rest else out
