"""Sets of hashed word shingles, and the words they are made of."""

from __future__ import annotations

import numpy as np
import xxhash

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, kept for short words that come again; dropped all at once when they are many."""

    def __init__(self, keep: int = 100_000):
        super().__init__()
        self.keep = keep

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 32:
            if len(self) > self.keep:
                self.clear()
            self[word] = found
        return found

    def of(self, text: bytes) -> np.ndarray:
        """Hashes of the words of a UTF-8 text: what stands between ASCII white space, with A-Z lowered."""
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit changes about half of the output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total += words[i:i + len(total)] * FACTORS[i]
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct run hashes in ascending order."""
    return np.unique(runs(words, size))
