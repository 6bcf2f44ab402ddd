"""Canonical length-limited Huffman codes over integer symbols, encoded and decoded with numpy.

Codes are assigned by (length, symbol), so the code lengths alone restore them.  Bits run
from the highest of each byte to the lowest.
"""

from __future__ import annotations

import numpy as np

#: Longest code that a 32-bit window starting at any bit of a byte is sure to hold.
LONGEST = 24


def code_lengths(counts: np.ndarray, limit: int | None = None) -> np.ndarray:
    """Optimal code length per symbol under ``limit`` bits, by package-merge; 0 for unused symbols.

    The default limit leaves four bits above what the number of used symbols needs.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    least = int(len(used) - 1).bit_length()
    limit = limit or min(LONGEST, max(12, least + 4))
    if not least <= limit <= LONGEST:
        raise ValueError(f"{len(used)} symbols need codes of {least} to {LONGEST} bits, not {limit}")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    packages, leaves_within = np.zeros(0), []
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        leaves_within.append(np.cumsum(by_weight < len(weights)))
        merged = merged[by_weight]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken, depth = 2 * (len(order) - 1), np.zeros(len(order), dtype=np.uint8)
    for leaves in reversed(leaves_within):
        if not taken:
            break
        n = int(leaves[taken - 1])
        depth[:n] += 1
        taken = 2 * (taken - n)
    lengths[order] = depth
    return lengths


def _codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols in code order, the code of each left-aligned to the longest length, and that length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=1))
    room = np.left_shift(np.uint64(1), (longest - lengths[order]).astype(np.uint64))
    return order, np.cumsum(room) - room, longest


class Encoder:
    """Writes ids as one bit string."""

    def __init__(self, lengths: np.ndarray) -> None:
        order, aligned, longest = _codes(lengths)
        self.lengths = lengths.astype(np.int64)
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = aligned >> (longest - self.lengths[order]).astype(np.uint64)

    def encode(self, ids: np.ndarray, every: int) -> tuple[bytes, np.ndarray]:
        """The bits, padded to whole bytes, and the bit offset of every ``every``-th id."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        total = int(ends[-1]) if len(ids) else 0
        words = np.zeros(total // 64 + 2, dtype=np.uint64)
        if len(ids):
            codes, at = self.codes[ids], starts >> 6
            left = 64 - sizes - (starts & 63)
            fits = left >= 0
            first = np.where(fits, codes << np.maximum(left, 0).astype(np.uint64),
                             codes >> np.maximum(-left, 0).astype(np.uint64))
            heads = np.flatnonzero(np.diff(at, prepend=-1))
            words[at[heads]] = np.bitwise_or.reduceat(first, heads)
            over = ~fits
            words[at[over] + 1] |= codes[over] << (64 + left[over]).astype(np.uint64)
        return words.astype(">u8").tobytes()[:(total + 7) // 8], starts[::every]


class Decoder:
    """Reads ids by table look-up, all independent blocks side by side."""

    def __init__(self, lengths: np.ndarray) -> None:
        order, aligned, self.longest = _codes(lengths)
        room = np.left_shift(1, self.longest - lengths[order].astype(np.int64))
        self.symbols = np.zeros(1 << self.longest, dtype=np.uint32)
        self.sizes = np.zeros(1 << self.longest, dtype=np.uint8)
        filled = int(room.sum())
        self.symbols[:filled] = np.repeat(order, room)
        self.sizes[:filled] = np.repeat(lengths[order], room)

    def decode(self, bits: bytes, checkpoints: np.ndarray, every: int, n: int) -> np.ndarray:
        """The ``n`` ids of blocks that start at the given bit offsets, ``every`` ids a block."""
        data = np.frombuffer(bits + b"\0\0\0\0", dtype=np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at = checkpoints.astype(np.int64)
        out = np.zeros((every, len(at)), dtype=np.uint32)
        shift = np.uint32(32 - self.longest)
        full = len(at) - bool(n % every)
        for i in range(min(every, n)):
            if i == n % every and full < len(at):
                at = at[:full]
            seen = (window[at >> 3] << (at & 7).astype(np.uint32)) >> shift
            out[i, :len(at)] = self.symbols[seen]
            at = at + self.sizes[seen]
        return out.T.reshape(-1)[:n]
