"""A NumPy hash table with vectorised lookups."""

import numpy as np

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_EMPTY_KEY = -1


class HashTable:
    """A linear-probing map from unique non-negative 64-bit keys to 32-bit values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        bits = (3 * len(keys) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, _EMPTY_KEY, np.int64)
        self._values = np.full(1 << bits, missing, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_free = self._keys[slots] == _EMPTY_KEY
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next_slots(slots[~inserted])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up a 1-D array of keys, returning the ``missing`` value for keys not found."""
        slots = self._first_slots(keys)
        slot_keys = self._keys.take(slots)
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_KEY))
        while len(pending):
            slots[pending] = self._next_slots(slots[pending])
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_KEY)]
        return self._values.take(slots)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * MULTIPLIER >> self._shift).view(np.int64)

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
