"""A sequence of token ids as bit planes that can be searched without unpacking them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bits between two stored ranks.
BLOCK = 512


@dataclass
class WaveletMatrix:
    """Bit planes, highest bit first; each plane orders the ids by the bits of the planes before it.

    ``ranks`` holds, for every plane, the ones before each block of ``BLOCK``
    bits, and ``zeros`` the zeros of the whole plane.
    """

    size: int
    planes: list[np.ndarray]
    ranks: list[np.ndarray]
    zeros: list[int]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max(initial=0)).bit_length())
        planes, ranks, zeros = [], [], []
        values = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        for level in range(depth - 1, -1, -1):
            ones = (values >> level) & 1 == 1
            plane = np.packbits(ones, bitorder="little")
            plane = np.pad(plane, (0, -len(plane) % (BLOCK // 8)))
            counts = np.bitwise_count(plane.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.int64)
            planes.append(plane)
            ranks.append(np.concatenate(([0], np.cumsum(counts))).astype(np.uint32))
            zeros.append(len(ids) - int(counts.sum()))
            values = np.concatenate((values[~ones], values[ones]))
        return cls(len(ids), planes, ranks, zeros)

    def _ones_before(self, level: int, at: int) -> int:
        block = at // BLOCK
        rest = np.unpackbits(
            self.planes[level][block * BLOCK // 8 : (at + 7) // 8], count=at - block * BLOCK, bitorder="little"
        )
        return int(self.ranks[level][block]) + int(rest.sum())

    def _down(self, level: int, at: int, one: int) -> int:
        ones = self._ones_before(level, at)
        return self.zeros[level] + ones if one else at - ones

    def _up(self, level: int, at: int, one: int) -> int:
        """Where the element at a position of the next order stands in this plane's order."""
        rank = at - self.zeros[level] if one else at
        before = self.ranks[level].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, rank, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == one)[rank - before[block]])

    def _bits(self, token: int) -> list[int]:
        return [token >> level & 1 for level in range(len(self.planes) - 1, -1, -1)]

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            one = plane[at // 8] >> at % 8 & 1
            value = value << 1 | int(one)
            at = self._down(level, at, one)
        return value

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before position ``end``, or in all."""
        if token >> len(self.planes):
            return 0
        low, high = 0, self.size if end is None else end
        for level, one in enumerate(self._bits(token)):
            low, high = self._down(level, low, one), self._down(level, high, one)
        return high - low

    def find(self, token: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of an id, counted from 0."""
        if not 0 <= nth < self.count(token):
            raise IndexError(f"id {token} has no occurrence {nth}")
        bits, at = self._bits(token), 0
        for level, one in enumerate(bits):
            at = self._down(level, at, one)
        at += nth
        for level in range(len(bits) - 1, -1, -1):
            at = self._up(level, at, bits[level])
        return at

    def decode(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.size, dtype=np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[~ones] = values[: self.zeros[level]]
            above[ones] = values[self.zeros[level] :] | np.uint32(1 << len(self.planes) - 1 - level)
            values = above
        return values
