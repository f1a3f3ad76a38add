"""Integer ids for the keys seen by a task. Unlike Arrow dictionary indices, the ids are stable across batches."""

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small enough for a chunk to stay in the CPU cache between operations.
_KEYS_PER_CHUNK = 1 << 15


class KeyIndexer:
    """Assigns ids from 1 to distinct 64-bit keys in insertion order. ``keys[id]`` is the reverse lookup."""

    def __init__(self) -> None:
        self.keys = np.zeros(1, np.int64)
        self._cells = np.zeros(2, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or 0 for an unknown key."""
        ids = np.empty(len(keys), np.int32)
        is_collision = np.empty(len(keys), bool)
        for start in range(0, len(keys), _KEYS_PER_CHUNK):
            chunk = slice(start, start + _KEYS_PER_CHUNK)
            slot_ids = self._cells.take(
                self._first_cells(keys[chunk]), out=ids[chunk], mode="wrap"
            )
            is_collision[chunk] = (
                self.keys.take(slot_ids, mode="wrap") != keys[chunk]
            ) & (slot_ids != 0)
        pending = np.flatnonzero(is_collision)
        keys = keys.take(pending)
        slots = self._first_cells(keys)
        while len(pending):
            slots += 1
            ids[pending] = slot_ids = self._cells.take(slots, mode="wrap")
            unresolved = np.flatnonzero(
                (self.keys.take(slot_ids) != keys) & (slot_ids != 0)
            )
            pending = pending.take(unresolved)
            keys = keys.take(unresolved)
            slots = slots.take(unresolved)
        return ids

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, assigning new ids to unknown keys."""
        ids = self.find(keys)
        if len(unknown := np.flatnonzero(ids == 0)):
            encoded = pa.array(keys.take(unknown)).dictionary_encode()
            first_id = len(self.keys)
            ids[unknown] = first_id + encoded.indices.to_numpy()
            self.keys = np.concatenate([self.keys, encoded.dictionary.to_numpy()])
            if 2 * len(self.keys) > len(self._cells):
                self._cells, first_id = (
                    np.zeros(4 << len(self.keys).bit_length(), np.int32),
                    1,
                )
            self._enter_from(first_id)
        return ids

    def _enter_from(self, first_id: int) -> None:
        """Insert ids by linear probing. Early keys tend to be frequent, so they are written last to win collisions."""
        ids = np.arange(len(self.keys) - 1, first_id - 1, -1, np.int32)
        slots = self._first_cells(self.keys.take(ids))
        while len(ids):
            is_free = self._cells.take(slots) == 0
            self._cells[slots[is_free]] = ids[is_free]
            unresolved = np.flatnonzero(self._cells.take(slots) != ids)
            ids = ids.take(unresolved)
            slots = (slots.take(unresolved) + 1) % len(self._cells)

    def _first_cells(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) * _HASH_MULTIPLIER
        slots >>= np.uint64(65 - len(self._cells).bit_length())
        return slots.view(np.int64)
