"""Hashing the words and word runs of whole texts with array operations."""

from __future__ import annotations

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    return (x ^ (x >> np.uint64(29))) * _SPREAD


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the white-space separated words of UTF-8 texts.

    A word's hash is a polynomial over its bytes, taken from running sums, so the
    cost is a few array operations per text.
    """

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of each word of a byte array."""
        if len(data) >= len(self._up):
            self._up, self._down = (_powers(b, len(data) * 5 // 4 + 2) for b in (_BASE, _INVERSE))
        visible = np.zeros(len(data) + 2, dtype=bool)
        np.logical_not(_SPACE[data], out=visible[1:-1])
        edges = np.flatnonzero(visible[1:] != visible[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * self._up[: len(data)], out=sums[1:])
        return starts, ends, mixed((sums[ends] - sums[starts]) * self._down[starts])

    def shingles(self, text: bytes, size: int) -> np.ndarray:
        """The sorted set of hashes of ``size``-word runs, with A-Z in lower case. A
        shorter text is one run; one without words has none."""
        words = self.words(np.frombuffer(text.lower(), dtype=np.uint8))[2]
        return np.unique(word_runs(words, size))


def word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, or of the whole of a shorter sequence."""
    if not len(words):
        return words
    length = min(size, len(words))
    n = len(words) - length + 1
    total = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        total = total * _SPREAD + words[i : i + n]
    return mixed(total)


def set_key(tokens: np.ndarray) -> int:
    """A signed 64-bit name of a set of hashes."""
    return int(mixed(mixed(tokens + np.uint64(len(tokens))).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])
