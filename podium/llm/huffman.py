"""Canonical Huffman codes of limited length, packed and unpacked with numpy."""

from __future__ import annotations

import numpy as np

#: Symbols between two checkpoints; all stretches of a block are decoded side by side.
STRETCH = 256


def code_lengths(counts: np.ndarray, limit: int = 20) -> np.ndarray:
    """Bits for each symbol, at most ``limit``, with the least total for these counts (package-merge).

    Symbols with count 0 get no code (0 bits).
    """
    used = np.flatnonzero(counts)
    bits = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        bits[used] = 1
        return bits
    limit = max(limit, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    n, row, single = len(order), weights, [np.ones(len(order), bool)]
    for _ in range(limit - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        by_weight = np.argsort(both, kind="stable")
        row = both[by_weight]
        single.append(by_weight < n)
    take = 2 * n - 2
    for symbols in reversed(single):
        few = int(symbols[:take].sum())
        bits[order[:few]] += 1
        take = 2 * (take - few)
    return bits


def canonical_codes(bits: np.ndarray) -> np.ndarray:
    """The canonical code of each symbol: ascending by length, then by symbol."""
    order = np.lexsort((np.arange(len(bits)), bits))
    order = order[bits[order] > 0]
    widest = int(bits.max(initial=1))
    steps = np.uint64(1) << (widest - bits[order]).astype(np.uint64)
    codes = np.zeros(len(bits), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (widest - bits[order]).astype(np.uint64)
    return codes


def pack(symbols: np.ndarray, bits: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The symbols' codes as one bit string, and the bit offset of every ``STRETCH``-th symbol."""
    size = bits[symbols].astype(np.int64)
    end = np.cumsum(size)
    start = end - size
    total = int(end[-1]) if len(end) else 0
    words = np.zeros(total // 64 + 2, np.uint64)
    code = codes[symbols]
    # Codes that start in one 64-bit word are disjoint, so they add up; a code may run on into the next word.
    room = 64 - (start & 63) - size
    inside = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
    if len(symbols):
        word = start >> 6
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] += np.add.reduceat(inside, first)
        over = np.flatnonzero(room < 0)
        words[word[over] + 1] += code[over] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes(), start[::STRETCH]


class Decoder:
    """Looks codes up in one table indexed by the next ``width`` bits."""

    def __init__(self, bits: np.ndarray):
        self.width = int(bits.max(initial=1))
        order = np.lexsort((np.arange(len(bits)), bits))
        order = order[bits[order] > 0]
        spans = 1 << (self.width - bits[order].astype(np.int64))
        self.symbol = np.zeros(1 << self.width, np.uint32)
        self.bits = np.ones(1 << self.width, np.uint8)
        self.symbol[: spans.sum()] = np.repeat(order, spans)
        self.bits[: spans.sum()] = np.repeat(bits[order], spans)

    def unpack(self, data: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` symbols of a bit string made by :func:`pack`."""
        words = np.frombuffer(data, ">u8").astype(np.uint64)
        out = np.zeros((STRETCH, len(checkpoints)), np.uint32)
        at, drop = checkpoints.astype(np.int64), np.uint64(64 - self.width)
        last = len(words) - 2
        for i in range(STRETCH):
            word, shift = np.minimum(at >> 6, last), (at & 63).astype(np.uint64)
            window = (words[word] << shift) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - shift))
            key = (window >> drop).astype(np.int64)
            out[i] = self.symbol[key]
            at = at + self.bits[key]
        return out.T.reshape(-1)[:n]
