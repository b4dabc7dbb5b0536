"""A minimal perfect hash: n distinct keys to the numbers 0 .. n-1 in about three bits a key."""

from __future__ import annotations

import io

import numpy as np

from travelfeat.llm.batches import mixed

_ROOM = 1.5  # slots per key in each level


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    step = np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)
    return mixed(keys[:, 0] ^ mixed(keys[:, 1] + step)) % np.uint64(size)


class PerfectHash:
    """Keys are rows of two unsigned 64-bit hashes.

    Each level is a bit array. A key that has a slot to itself sets that bit;
    those that collide go on to the next, smaller level. The number of a key
    is the number of bits set before its own, so a lookup reads one or two
    levels on average and never a list of keys.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct rows; equal rows can't be told apart and raise an error."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("keys must be distinct")
        sizes, levels = [], []
        while len(keys):
            size = 64 * (int(_ROOM * len(keys)) // 64 + 1)
            slots = _slot(keys, len(sizes), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[slots.astype(np.int64)]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, np.uint64), *levels]))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or any number, for one that was not built in."""
        found = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            bit = _slot(keys[left], level, size).astype(np.int64) + base
            word, shift = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            found[left[hit]] = (self.before[bit >> 6] + below)[hit]
            left, base = left[~hit], base + size
        return found


def to_bytes(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def from_bytes(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)
