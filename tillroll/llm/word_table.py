"""Numbers for words, worked out once and summed over texts."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np


class WordTable:
    """Rows of numbers for words; rows of words that come again are kept, and dropped all at once when they are many.

    ``rows`` takes a list of distinct words and returns one row of ``width`` numbers for each.
    """

    def __init__(self, rows: Callable[[list], np.ndarray], width: int, keep: int = 300_000):
        self.rows, self.width, self.keep = rows, width, keep
        self._empty()

    def _empty(self) -> None:
        self.place: dict = {}
        self.table = np.zeros((0, self.width))

    def find(self, split: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The place in ``table`` of every word of all lists, one after another, and each list's length."""
        if len(self.place) > self.keep:
            self._empty()
        new = list(set().union(*split) - self.place.keys())
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.table = np.concatenate([self.table, self.rows(new)])
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        return np.fromiter(map(self.place.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum()), sizes

    def sums(self, split: list[list]) -> np.ndarray:
        """For each list of words the sum of their rows."""
        at, sizes = self.find(split)
        total = np.zeros((len(at) + 1, self.width))
        np.cumsum(self.table[at], axis=0, out=total[1:])
        ends = sizes.cumsum()
        return total[ends] - total[ends - sizes]
