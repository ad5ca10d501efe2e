"""Hashes of the words, lines and word n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed together; a longer text is hashed alone.
BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])


def blocks(texts: list[bytes], most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts that hold about as many bytes."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= most):
            size += len(texts[end])
            end += 1
        yield at, end
        at = end


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the values before each place, and of all."""
    sums = np.zeros(len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the hashes' differences over all bits."""
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(29)


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base % 2**64, np.uint64)
    powers[:1] = 1
    return powers.cumprod(dtype=np.uint64)


class HashedTexts:
    """UTF-8 texts with the places and hashes of their words, which white space in ASCII parts.

    Any range of bytes is hashed from two running sums. ``owner`` numbers each word's text.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.bounds = running(np.array([len(x) + 1 for x in texts]))
        self._sums = running((self.data + np.uint64(1)) * _powers(_BASE, len(self.data)))
        self._inverses = _powers(pow(_BASE, -1, 2**64), len(self.data))
        space = _SPACE[self.data]
        #: Code points in words before each byte.
        self.letters = running(~space & (self.data & 0xC0 != 0x80))
        edges = np.flatnonzero(np.diff(space, prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]  # the last byte is white space, so each word ends
        self.owner = np.searchsorted(self.bounds, self.starts, "right") - 1
        self.words = self.hashes(self.starts, self.ends)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of n words in one text."""
        size = max(0, len(self.words) - n + 1)
        rolled = np.zeros(size, np.uint64)
        for step in range(n):
            rolled = rolled * np.uint64(_BASE) + self.words[step : step + size]
        at = np.flatnonzero(self.owner[:size] == self.owner[n - 1 :][:size])
        return at, mixed(rolled[at])
