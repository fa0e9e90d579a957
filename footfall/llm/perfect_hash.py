"""A minimal perfect hash function, built as a cascade of bit arrays (Limasset et al., 2017)."""

from __future__ import annotations

import numpy as np

from footfall.llm.arrays import mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps n distinct 64-bit keys one-to-one onto slots 0 to n - 1, using about five bits per key.

    Each level hashes the remaining keys into a bit array and sets the bits that exactly one key maps to. A key's
    slot is the rank of its bit, i.e. the number of set bits before it. The keys themselves are not stored.
    """

    def __init__(self, keys: np.ndarray):
        self._sizes: list[int] = []
        levels = [np.empty(0, np.uint8)]
        while len(keys):
            size = 64 * (1 + _BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(self._sizes), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            if not is_unique.any() and len(np.unique(keys)) < len(keys):
                raise ValueError("The keys of a perfect hash must be distinct")
            levels.append(np.packbits(is_unique, bitorder="little"))
            self._sizes.append(size)
            keys = keys[~is_unique[positions]]
        self._words = np.concatenate(levels).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = (np.cumsum(popcounts) - popcounts).astype(np.uint32)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. A key outside the original set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self._sizes):
            positions = offset + _bit_positions(keys[pending], level, size)
            words = self._words[positions >> 6]
            bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = words & bit_mask != 0
            slots[pending[is_set]] = (
                self._ones_before[positions >> 6]
                + np.bitwise_count(words & (bit_mask - 1))
            )[is_set]
            pending, offset = pending[~is_set], offset + size
        return slots


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix64(keys ^ mix64(np.array([level]))) % size
