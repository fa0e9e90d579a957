"""A hash table of 64-bit keys with vectorised construction and lookup."""

from __future__ import annotations

import numpy as np

from footfall.llm.arrays import mix64

_ABSENT = -1
_MIN_SLOTS_PER_KEY = 3


class KeyIndex:
    """Maps distinct keys to their positions by linear probing. The load factor is low, so most need only one probe."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys, 0)
        self._slots = np.full(
            1 << (_MIN_SLOTS_PER_KEY * len(keys)).bit_length(), _ABSENT, np.int32
        )
        pending = np.arange(len(keys))
        probe_slots = self._wrapped(mix64(keys))
        while len(pending):
            free = np.flatnonzero(self._slots[probe_slots] == _ABSENT)
            self._slots[probe_slots[free]] = pending[free]
            collisions = np.flatnonzero(self._slots[probe_slots] != pending)
            pending = pending[collisions]
            probe_slots = self._wrapped(probe_slots[collisions] + 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is absent."""
        probe_slots = self._wrapped(mix64(keys))
        positions = self._slots[probe_slots].astype(np.int64)
        pending = self._collisions(positions, keys)
        while len(pending):
            probe_slots[pending] = self._wrapped(probe_slots[pending] + 1)
            positions[pending] = self._slots[probe_slots[pending]]
            pending = pending[self._collisions(positions[pending], keys[pending])]
        return positions

    def _wrapped(self, slots: np.ndarray) -> np.ndarray:
        return slots & (len(self._slots) - 1)

    def _collisions(self, positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the indices of probes that hit a slot occupied by a different key."""
        return np.flatnonzero((positions != _ABSENT) & (self._keys[positions] != keys))
