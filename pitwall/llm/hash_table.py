"""A hash table that is built and probed with whole numpy arrays."""

from __future__ import annotations

import numpy as np

EMPTY = np.uint64(2**64 - 1)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class IntTable:
    """Maps unsigned 64-bit keys (any but the largest) to non-negative integers, by linear probing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(2 * len(keys) + 1).bit_length())
        self._shift = np.uint64(64 - bits)
        self._last = (1 << bits) - 1
        self._keys = np.full(1 << bits, EMPTY)
        self._values = np.full(1 << bits, -1, np.int32)
        slot = self._home(keys)
        while keys.size:
            free = self._keys[slot] == EMPTY
            self._keys[slot[free]] = keys[free]
            placed = self._keys[slot] == keys
            self._values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & self._last

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * MULTIPLIER) >> self._shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where it is absent."""
        shape, keys = keys.shape, keys.ravel()
        slot = self._home(keys)
        found = self._keys[slot]
        out = np.where(found == keys, self._values[slot], np.int32(-1))
        left = np.flatnonzero((found != keys) & (found != EMPTY))
        slot = slot[left]
        while left.size:
            slot = (slot + 1) & self._last
            found, wanted = self._keys[slot], keys[left]
            hit = found == wanted
            out[left[hit]] = self._values[slot[hit]]
            go_on = ~hit & (found != EMPTY)
            left, slot = left[go_on], slot[go_on]
        return out.reshape(shape)

    def to_dict(self) -> dict[int, int]:
        used = self._keys != EMPTY
        return dict(zip(self._keys[used].tolist(), self._values[used].tolist()))
