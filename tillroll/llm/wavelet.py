"""A wavelet matrix: a token sequence as one bit-plane per bit of a token id.

Each plane holds one bit of every token, highest bit first; after each plane
the tokens are dealt, in stable order, zeros first. Counting the ones before a
position (rank) and finding the n-th one (select) in the planes is enough to
read any token, count a token in any range and find its occurrences, without
unpacking the sequence.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BLOCK = 64


@dataclass
class Plane:
    """One bit of each token, packed, with running counts of ones for every block of bytes."""

    bits: np.ndarray
    size: int
    zeros: int
    _ones: np.ndarray | None = field(default=None, repr=False)

    def unpacked(self) -> np.ndarray:
        return np.unpackbits(self.bits, count=self.size).view(bool)

    def bit(self, at: int) -> int:
        return int(self.bits[at >> 3] >> (7 - (at & 7))) & 1

    def ones_by_block(self) -> np.ndarray:
        if self._ones is None:
            counts = np.bitwise_count(np.pad(self.bits, (0, -len(self.bits) % BLOCK))).reshape(-1, BLOCK)
            self._ones = np.concatenate([[0], counts.sum(axis=1, dtype=np.int64).cumsum()])
        return self._ones

    def rank(self, end: int, bit: int) -> int:
        """How many of the first ``end`` bits equal ``bit``."""
        block, whole = end // (8 * BLOCK), end >> 3
        ones = int(self.ones_by_block()[block]) + int(np.bitwise_count(self.bits[block * BLOCK:whole]).sum())
        if end & 7:
            ones += (int(self.bits[whole]) >> (8 - (end & 7))).bit_count()
        return ones if bit else end - ones

    def select(self, nth: int, bit: int) -> int:
        """The position of the ``nth`` (from 0) bit that equals ``bit``."""
        ones = self.ones_by_block()
        counts = ones if bit else np.arange(len(ones)) * 8 * BLOCK - ones
        block = int(np.searchsorted(counts, nth, side="right")) - 1
        first = block * BLOCK
        bits = np.unpackbits(self.bits[first:first + BLOCK])
        return first * 8 + int(np.flatnonzero(bits == bit)[nth - int(counts[block])])


class WaveletMatrix:
    """A sequence of unsigned integers below ``2 ** len(planes)``."""

    def __init__(self, planes: list[Plane], size: int):
        self.planes, self.size = planes, size

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        now = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = []
        for level in reversed(range(levels)):
            ones = (now & now.dtype.type(1 << level)).astype(bool)
            zeros = np.flatnonzero(~ones)
            planes.append(Plane(np.packbits(ones), len(now), len(zeros)))
            now = np.concatenate([now.take(zeros), now.take(np.flatnonzero(ones))])
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """The whole sequence, undoing the planes from the last to the first."""
        now = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            ones = plane.unpacked()
            before = np.empty_like(now)
            before[np.flatnonzero(~ones)] = now[:plane.zeros]
            before[np.flatnonzero(ones)] = now[plane.zeros:] | now.dtype.type(1 << level)
            now = before
        return now

    def access(self, at: int) -> int:
        """The token at position ``at``."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        token = 0
        for plane in self.planes:
            bit = plane.bit(at)
            at = plane.rank(at, bit) + (plane.zeros if bit else 0)
            token = token << 1 | bit
        return token

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` stands in positions ``start`` to ``end``, the latter excluded."""
        first, last = self._narrow(token, start, self.size if end is None else end)
        return last - first

    def _narrow(self, token: int, first: int, last: int) -> tuple[int, int]:
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            bit = token >> level & 1
            offset = plane.zeros if bit else 0
            first, last = plane.rank(first, bit) + offset, plane.rank(last, bit) + offset
        return first, last

    def find(self, token: int, nth: int = 0) -> int:
        """The position of the ``nth`` (from 0) occurrence of ``token``, or -1."""
        first, last = self._narrow(token, 0, self.size)
        at = first + nth
        if not first <= at < last:
            return -1
        for level, plane in enumerate(reversed(self.planes)):
            bit = token >> level & 1
            at = plane.select(at - plane.zeros if bit else at, bit)
        return at
