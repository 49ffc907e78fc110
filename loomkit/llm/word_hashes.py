"""Hashes of word windows, computed for many texts at once.

Words are separated by ASCII white space.  In ``Words`` every distinct word
gets a cryptographic hash, so that no text can be written to make two words
look equal.  Hashes of neighbouring words are then combined in pairs, pairs of
pairs and so on, which takes a few steps over all windows together.

``WordRuns`` hashes windows from running sums over the bytes, without looking
at single words.  That is much faster, but texts can be written to make such
hashes collide, so windows with equal ones still have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible step, so different values stay different)."""
    out = values.astype(np.uint64)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


def byte_hashes(values: Sequence[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each value, one column each; equal rows mean equal values."""
    known = {value: blake2b(value, digest_size=16).digest() for value in set(values)}
    return np.frombuffer(b"".join(map(known.__getitem__, values)), dtype="<u8").reshape(-1, 2)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _combined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values."""
    out, done, step, width = None, 0, hashes, 1
    while True:
        if size & width:
            out = step if out is None else _joined(out[: len(step) - done], step[done:])
            done += width
        if done == size:
            return out[: len(hashes) - size + 1]
        step, width = _joined(step[:-width], step[width:]), 2 * width


@dataclass
class Words:
    """Number of words of several texts, and the hashes of all their words, one text after the other."""

    counts: np.ndarray
    hashes: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on, also where they reach into the next text."""
        if len(self.hashes) < size:
            return np.zeros(0, dtype=np.uint64)
        return _combined(self.hashes, size)

    def range_hash(self, first: int, count: int) -> np.ndarray:
        """Hash of one run of words."""
        return _combined(self.hashes[first : first + count], count)


def split_words(texts: Iterable[bytes | None], lower: bool = False) -> Words:
    """Words of every text; ``lower`` turns A-Z into a-z and leaves other letters alone.  A null text has none."""
    words: list[bytes] = []
    counts = []
    for text in texts:
        own = (text.lower() if lower else text).split() if text else []
        words += own
        counts.append(len(own))
    return Words(np.array(counts, dtype=np.int64), byte_hashes(words)[:, 0])


# Bytes that are summed at a time, and the powers of an odd number and of its inverse for their places.
_PIECE = 1 << 16
_FACTOR = 0x9E3779B97F4A7C15


def _powers(factor: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [factor] * _PIECE, dtype=np.uint64))


_POWERS, _INVERSES = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))
_BYTE_VALUES = mix(np.arange(1, 257))


class WordRuns:
    """Words that stand in one buffer, with one space or line feed between any two."""

    def __init__(self, data: bytes) -> None:
        codes = np.frombuffer(data, dtype=np.uint8)
        gaps = np.flatnonzero((codes == 32) | (codes == 10))
        self.starts = np.concatenate(([0], gaps + 1))
        self.ends = np.append(gaps, len(codes))
        self._before, self._back, self._upto = (np.empty(len(self.starts), dtype=np.uint64) for _ in range(3))
        total, power, inverse = (np.array([v], dtype=np.uint64) for v in (0, 1, 1))
        for at in range(0, len(codes), _PIECE):
            values = _BYTE_VALUES[codes[at : at + _PIECE]]
            sums = np.zeros(len(values) + 1, dtype=np.uint64)
            np.cumsum(values * _POWERS[: len(values)], out=sums[1:])
            some = slice(*np.searchsorted(self.starts, (at, at + _PIECE)))
            self._before[some] = total + power * sums[self.starts[some] - at]
            self._back[some] = inverse * _INVERSES[self.starts[some] - at]
            some = slice(*np.searchsorted(self.ends, (at + 1, at + _PIECE + 1)))
            self._upto[some] = total + power * sums[self.ends[some] - at]
            total, power, inverse = total + power * sums[-1], power * _POWERS[-1], inverse * _INVERSES[-1]

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; it depends on their bytes, not on their place."""
        count = max(len(self.starts) - size + 1, 0)
        return mix((self._upto[size - 1 :] - self._before[:count]) * self._back[:count])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    out, width = values, 1
    while width * 2 <= size:
        out, width = np.minimum(out[:-width], out[width:]), width * 2
    rest = size - width
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out
