"""Minimal perfect hashing: each of n known keys gets its own number below n."""

from __future__ import annotations

import numpy as np

from graphloom.llm.textbytes import mix


class PerfectHash:
    """Numbers for distinct 64-bit ``keys``.

    Each level hashes the keys that are left into twice as many places and settles
    those that are alone in theirs, so a few levels settle all. A key's number is the
    rank of its place among all settled ones. Any other key would get some number
    too, so the key of each number is kept to tell them apart.
    """

    def __init__(self, keys: np.ndarray):
        left = np.unique(keys.astype(np.uint64))
        self.keys, self.levels = np.zeros(len(left), dtype=np.uint64), []
        settled = 0
        while len(left):
            place = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            numbers = np.where(alone, settled + np.cumsum(alone) - 1, -1).astype(np.int32)
            self.levels.append(numbers)
            found = numbers[place]
            self.keys[found[found >= 0]] = left[found >= 0]
            left, settled = left[found < 0], settled + int(alone.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that is not known raises a ``KeyError``."""
        keys = keys.astype(np.uint64)
        found = np.full(len(keys), -1, dtype=np.int64)
        for level, numbers in enumerate(self.levels):
            left = np.flatnonzero(found < 0)
            if not len(left):
                break
            found[left] = numbers[self._places(keys[left], level, len(numbers))]
        wrong = (found < 0) | (self.keys[found] != keys) if len(self.keys) else np.ones(len(keys), dtype=bool)
        if wrong.any():
            raise KeyError(int(keys[wrong][0]))
        return found
