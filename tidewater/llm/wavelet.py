"""Wavelet matrices: a token sequence as succinct bit planes that answer questions in place.

A matrix holds one plane of bits for each bit of the ids, the highest first. After each
plane the sequence is split stably: ids with a zero there, then those with a one. Rank
directories over the planes then give, from the one compressed form, the token at a
position, the number of times a token occurs before a position, and where it occurs.

File form of a matrix, little-endian: the mark ``WVM1``, the number of planes (1 byte),
three zero bytes, the number of ids (8 bytes); then for each plane its number of zeros
(8 bytes) and its bits, the first in the highest bit of the first byte.
"""

from __future__ import annotations

import struct

import numpy as np

MARK = b"WVM1"

#: Bytes of a plane between two entries of its rank directory.
BLOCK = 64


def encode(ids: np.ndarray, planes: int = 16) -> bytes:
    """The file form of a sequence of unsigned ids below ``2 ** planes``."""
    out = [MARK, struct.pack("<B3xQ", planes, len(ids))]
    for shift in range(planes - 1, -1, -1):
        ones = (ids >> shift & 1).astype(bool)
        zeros = ids[~ones]
        out += [struct.pack("<Q", len(zeros)), np.packbits(ones).tobytes()]
        ids = np.concatenate((zeros, ids[ones]))
    return b"".join(out)


class WaveletMatrix:
    """Reads the file form; rank directories are made when a question first needs them."""

    def __init__(self, data: bytes):
        if data[:4] != MARK:
            raise ValueError("not a wavelet matrix")
        self.planes, self.length = struct.unpack_from("<B3xQ", data, 4)
        size, at = (self.length + 7) // 8, 16
        self.zeros, self.bits = [], []
        for _ in range(self.planes):
            self.zeros.append(struct.unpack_from("<Q", data, at)[0])
            self.bits.append(np.frombuffer(data, np.uint8, size, at + 8))
            at += 8 + size
        self._ranks: list[np.ndarray] | None = None

    def tokens(self) -> np.ndarray:
        """The whole sequence, undoing the splits from the last plane to the first."""
        ids = np.zeros(self.length, np.uint16 if self.planes <= 16 else np.uint32)
        for level in range(self.planes - 1, -1, -1):
            ones = np.unpackbits(self.bits[level], count=self.length).astype(bool)
            before = np.empty_like(ids)
            before[~ones] = ids[: self.zeros[level]]
            before[ones] = ids[self.zeros[level] :] | ids.dtype.type(1 << self.planes - 1 - level)
            ids = before
        return ids

    def _ones(self, level: int, position: int) -> int:
        """Ones of a plane before a position."""
        if self._ranks is None:
            self._ranks = []
            for bits in self.bits:
                counts = np.bitwise_count(bits)
                starts = np.add.reduceat(counts, np.arange(0, len(counts), BLOCK), dtype=np.int64) if len(counts) else counts
                self._ranks.append(np.concatenate(([0], np.cumsum(starts, dtype=np.int64))))
        byte, bit = divmod(position, 8)
        block = byte // BLOCK
        count = int(self._ranks[level][block]) + int(np.bitwise_count(self.bits[level][block * BLOCK : byte]).sum())
        return count + (int(self.bits[level][byte]) >> 8 - bit).bit_count() if bit else count

    def access(self, position: int) -> int:
        """The token at a position."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        token = 0
        for level in range(self.planes):
            one = int(self.bits[level][position // 8]) >> 7 - position % 8 & 1
            ones = self._ones(level, position)
            position = self.zeros[level] + ones if one else position - ones
            token = token << 1 | one
        return token

    def _span(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's copies before ``end`` lie after the last plane."""
        start = 0
        for level in range(self.planes):
            low, high = self._ones(level, start), self._ones(level, end)
            if token >> self.planes - 1 - level & 1:
                start, end = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, end = start - low, end - high
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often the token occurs before ``end``, or at all."""
        if token >> self.planes:
            return 0
        start, stop = self._span(token, self.length if end is None else end)
        return stop - start

    def _nth(self, level: int, one: bool, n: int) -> int:
        """Position of the n-th one or zero (from 0) of a plane."""
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            ones = self._ones(level, middle)
            if (ones if one else middle - ones) <= n:
                low = middle
            else:
                high = middle
        return low

    def select(self, token: int, n: int) -> int:
        """Position of the token's n-th occurrence, from 0."""
        if not 0 <= n < self.rank(token):
            raise IndexError(n)
        position = self._span(token, self.length)[0] + n
        for level in range(self.planes - 1, -1, -1):
            one = bool(token >> self.planes - 1 - level & 1)
            position = self._nth(level, one, position - self.zeros[level] if one else position)
        return position

    def occurrences(self, token: int) -> list[int]:
        """All positions of a token, ascending."""
        return [self.select(token, n) for n in range(self.rank(token))]
