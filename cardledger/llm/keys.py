"""Vectorised lookup and factorisation of 64-bit keys.

Keys are hashed to slots, and the few that collide are rehashed into a smaller table.
Probing all keys in one step lets memory reads overlap, unlike in a pandas index.
"""

import itertools

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15


def _hash_to_slots(keys: np.ndarray, table: np.ndarray, attempt: int) -> np.ndarray:
    slots = keys.view(np.uint64) * np.uint64(pow(_MULTIPLIER, attempt + 1, 1 << 64))
    slots >>= 65 - len(table).bit_length()
    return slots.view(np.int64)


def _build_slot_table(
    keys: np.ndarray, indices: np.ndarray, attempt: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash table of the lowest index per slot (-1 if empty), and each key's slot value."""
    table = np.full(2 << max(len(keys).bit_length(), 13), -1, np.int32)
    slots = _hash_to_slots(keys, table, attempt)
    np.minimum.at(table.view(np.uint32), slots, indices.astype(np.uint32))
    return table, table.take(slots).astype(np.intp)


def first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each key."""
    _, first_indices = _build_slot_table(keys, np.arange(len(keys)), 0)
    pending = np.flatnonzero(keys.take(first_indices) != keys)
    attempts = itertools.count(1)
    while len(pending):
        pending_keys = keys.take(pending)
        _, stored_indices = _build_slot_table(pending_keys, pending, next(attempts))
        first_indices[pending] = stored_indices
        pending = pending[keys.take(stored_indices) != pending_keys]
    return first_indices


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's code, assigned in order of appearance, and the first index of each code."""
    first_indices = first_occurrence_indices(keys)
    codes = np.arange(len(keys))
    unique_indices = np.flatnonzero(first_indices == codes)
    codes[unique_indices] = np.arange(len(unique_indices))
    return codes.take(first_indices), unique_indices


class KeyIndex:
    """A hash index over distinct keys. Only the keys are pickled; tables are built lazily."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self._tables = keys, []

    def __len__(self) -> int:
        return len(self.keys)

    def __reduce__(self) -> tuple:
        return KeyIndex, (self.keys,)

    def _build(self) -> None:
        pending = np.arange(len(self))
        while len(pending):
            table, stored_indices = _build_slot_table(
                self.keys.take(pending), pending, len(self._tables)
            )
            self._tables.append(table)
            pending = pending[stored_indices != pending]

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the index of each query key, or -1 if it is missing."""
        if not len(self):
            return np.full(len(query_keys), -1)
        if not self._tables:
            self._build()
        return self._probe(query_keys, 0)

    def _probe(self, query_keys: np.ndarray, attempt: int) -> np.ndarray:
        table = self._tables[attempt]
        indices = table.take(_hash_to_slots(query_keys, table, attempt)).astype(np.intp)
        collisions = np.flatnonzero(
            (self.keys.take(indices) != query_keys) & (indices >= 0)
        )
        is_last = attempt + 1 == len(self._tables)
        indices[collisions] = (
            -1 if is_last else self._probe(query_keys.take(collisions), attempt + 1)
        )
        return indices
