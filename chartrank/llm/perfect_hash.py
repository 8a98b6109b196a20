"""Minimal perfect hash tables over 64-bit hashes, as flat numpy arrays.

Keys are placed level by level: at each level a key that has a position to
itself keeps it, the others move on. A key's slot is the number of positions
taken before its own, so n keys fill n slots without gaps.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np

from chartrank.llm.tokens import mix


def _positions(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(words * 64)).astype(np.int64)


@dataclass
class HashedCounts:
    """For each key a fingerprint and a count, found through a minimal perfect hash.

    The fingerprint is the key's whole 64-bit hash, so no other key is taken for it.
    """

    levels: list[np.ndarray]
    before: list[np.ndarray]
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> HashedCounts:
        """``keys`` are distinct unsigned 64-bit hashes."""
        levels, before, left, taken = [], [], keys, 0
        while len(left):
            words = len(left) // 32 + 1
            at = _positions(left, len(levels), words)
            alone = np.bincount(at, minlength=words * 64)[at] == 1
            bits = np.zeros(words, dtype=np.uint64)
            np.bitwise_or.at(bits, at[alone] >> 6, np.uint64(1) << (at[alone] & 63).astype(np.uint64))
            ranks = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)) + taken
            levels.append(bits)
            before.append(ranks[:-1])
            taken, left = int(ranks[-1]), left[~alone]
        table = cls(levels, before, np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32))
        slot = table.slots(keys)
        table.fingerprints[slot] = keys
        table.counts[slot] = np.minimum(counts, 2**32 - 1)
        return table

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; of a key that is not in the table, any slot or -1."""
        slot, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            at = _positions(keys[left], level, len(bits))
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            slot[left[hit]] = (before[at >> 6] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        return slot

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for keys that are not in the table."""
        if not len(self.counts):
            return np.zeros(len(keys), dtype=np.int64)
        slot = self.slots(keys)
        known = (slot >= 0) & (self.fingerprints[slot] == keys)
        return np.where(known, self.counts[slot], 0).astype(np.int64)

    def to_bytes(self) -> bytes:
        return pickle.dumps((self.levels, self.before, self.fingerprints, self.counts), protocol=5)

    @classmethod
    def from_bytes(cls, data: bytes) -> HashedCounts:
        return cls(*pickle.loads(data))
