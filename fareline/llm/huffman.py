"""Canonical length-limited Huffman coding of integer ids, vectorised.

Ids are packed most significant bit first. Every ``BLOCK`` ids begin a block
whose bit offset is stored, so blocks can be decoded on their own; the decoder
uses that to read one id of every block at a time through a lookup table.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
BLOCK = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The optimal code length of each id under ``max_bits`` (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    # Each level merges the ids with pairs of the level below, by weight.
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))
        merged = merged[rank]
        packages = merged[0 : len(merged) // 2 * 2 : 2] + merged[1 : len(merged) // 2 * 2 : 2]
    # The cheapest 2n - 2 items of the top level say how many are taken below, and so on.
    taken = 2 * len(weights) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:taken].sum())
        lengths[order[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


class Codebook:
    """Codes and the decoding table that follow from the code lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        self.bits = int(self.lengths.max(initial=1))
        width = np.left_shift(1, self.bits - self.lengths[order])
        first = np.cumsum(width) - width
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = first >> (self.bits - self.lengths[order])
        # The last entry serves bits that no code begins with: only past the end of the data.
        self.symbols = np.zeros(1 << self.bits, np.uint32)
        self.symbols[: width.sum()] = np.repeat(order, width)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed ids and the bit offset of each block."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        if not len(ids):
            return b"", starts.astype(np.uint32)
        # Each code falls into one 32-bit word or across two; sums below 2**32 are exact.
        word, room = starts >> 5, 64 - (starts & 31) - sizes
        placed = self.codes[ids] << room.astype(np.uint64)
        count = int(ends[-1] >> 5) + 2
        high = np.bincount(word, (placed >> np.uint64(32)).astype(np.float64), count)
        low = np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), count)
        packed = (high + low).astype(np.uint32).astype(">u4").tobytes()
        return packed[: (int(ends[-1]) + 7) // 8], starts[::BLOCK].astype(np.uint64)

    def decode(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of blocks that begin at bits ``starts`` of ``data`` and hold ``sizes`` ids each."""
        out = np.empty(int(sizes.sum()), np.uint32)
        order = np.argsort(-sizes, kind="stable")
        at, sizes = starts[order].astype(np.int64), sizes[order]
        to = (np.cumsum(np.concatenate(([0], sizes[np.argsort(order)])))[:-1])[order]
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint32)
        # The 32 bits from each byte on.
        words = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        shift, mask = 32 - self.bits, (1 << self.bits) - 1
        for step in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes, -step, "left"))  # blocks with more than ``step`` ids
            window = words[at[:live] >> 3].astype(np.int64)
            found = self.symbols[(window >> (shift - (at[:live] & 7))) & mask]
            out[to[:live] + step] = found
            at[:live] += self.lengths[found]
        return out
