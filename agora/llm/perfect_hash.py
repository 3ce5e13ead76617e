"""Minimal perfect hashing of 64-bit keys, built and queried in whole arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from agora.llm.textarrays import mix

LOAD = 1.5

#: Slots whose marks share one machine word.
WORD = 64


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys ^ mix(np.array([level + 1]))[0]) % np.uint64(size)


@dataclass(frozen=True)
class PerfectHash:
    """Gives n different keys the numbers 0 to n-1.

    Level by level, keys that fall alone into a slot mark it, and the others go on to the
    next level.  A key's number is the count of marks before its own: ``counts`` holds the
    marks before each word of 64 slots, and the word itself tells the rest, so a lookup
    takes the same time for any number of keys.  Other keys get any number or -1, so a
    caller stores a fingerprint beside each number.
    """

    sizes: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build for ``keys``, which must all differ."""
        sizes, marks = [], []
        while len(keys):
            size = max(8, int(LOAD * len(keys)))
            slots = _slots(keys, len(sizes), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            marks.append(alone)
            keys = keys[~alone[slots]]
        padding = np.zeros(-sum(sizes) % WORD, bool)
        words = np.packbits(np.concatenate([*marks, padding]), bitorder="little").view("<u8")
        held = np.bitwise_count(words).astype(np.int64)
        return cls(np.array(sizes, np.int64), words, np.cumsum(held) - held)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        rest, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slots = base + _slots(keys[rest], level, int(size)).astype(np.int64)
            words, mark = self.words[slots // WORD], np.uint64(1) << (slots % WORD).astype(np.uint64)
            hit = (words & mark) != 0
            before = np.bitwise_count(words & (mark - np.uint64(1)))
            out[rest[hit]] = (self.counts[slots // WORD] + before)[hit]
            rest, base = rest[~hit], base + int(size)
        return out
