"""A minimal perfect hash index: numbers 0 to n - 1 for n known keys, without the keys.

Each level is a field of bits, about twice as many as keys are left. A key that is alone at
its hashed place sets the bit; the others go on to the next level. A key's number is the
count of set bits before its own, so a look-up reads one bit on each of a few levels. A
stored fingerprint of each key tells strangers apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from skyledger.llm.words import mix


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    shift = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys + shift) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


@dataclass
class KeyIndex:
    """``sizes``: bits of each level. ``bits``: all levels in a row, eight to a byte.
    ``before``: set bits ahead of each byte. ``prints``: the fingerprint of each number."""

    sizes: np.ndarray
    bits: np.ndarray
    before: np.ndarray
    prints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "KeyIndex":
        """An index of distinct 64-bit keys."""
        left, sizes, fields = keys.astype(np.uint64), [], []
        while len(left):
            size = -(-2 * len(left) // 8) * 8
            at = _places(left, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            fields.append(np.packbits(alone))
            left = left[~alone[at]]
        bits = np.concatenate(fields) if fields else np.empty(0, dtype=np.uint8)
        counts = np.bitwise_count(bits).astype(np.int64)
        index = cls(np.array(sizes, dtype=np.int64), bits, np.cumsum(counts) - counts,
                    np.zeros(len(keys), dtype=np.uint32))
        index.prints[index._number(keys.astype(np.uint64))] = fingerprints(keys.astype(np.uint64))
        return index

    def _number(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, dtype=np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + _places(keys[left], level, size)
            byte, bit = self.bits[at >> 3].astype(np.int64), at & 7
            found = (byte >> (7 - bit)) & 1 == 1
            earlier = np.bitwise_count(byte >> (8 - bit)).astype(np.int64)
            out[left[found]] = (self.before[at >> 3] + earlier)[found]
            left, base = left[~found], base + size
        return out

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, -1 for keys that aren't in the index.

        One in four billion strangers passes for a known key.
        """
        keys = keys.astype(np.uint64)
        number = self._number(keys)
        known = number >= 0
        known[known] = self.prints[number[known]] == fingerprints(keys[known])
        return np.where(known, number, -1)
