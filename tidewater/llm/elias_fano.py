"""Elias-Fano coding of ascending numbers, with constant-time access.

``n`` numbers below ``u`` take about ``2 + log2(u / n)`` bits each: the low
bits are stored as they are, the high bits as a row of ones and zeros in which
the one of number ``i`` stands ``high + i`` places from the start. A count of
the ones before each block of that row answers "where is the i-th one".
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 64  # bytes of the high part between two counts
_HEADER = struct.Struct("<QQB")  # numbers, bytes of the high part, low bits


class EliasFano:
    """A read-only ascending sequence of integers from 0 on; equal neighbours are allowed."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.bitwise_count(high)
        starts = np.arange(0, max(len(high), 1), BLOCK)
        self.before = np.concatenate(([0], np.cumsum(np.add.reduceat(ones, starts, dtype=np.int64)))) if len(high) else np.zeros(1, np.int64)

    @classmethod
    def of(cls, values) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if n == 0:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        if values[0] < 0 or (np.diff(values) < 0).any():
            raise ValueError("values must ascend from 0")
        low_bits = max(0, int(int(values[-1]) // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((int(values[-1]) >> low_bits) + n, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(
            n,
            low_bits,
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
            np.packbits(high, bitorder="little"),
        )

    def __len__(self) -> int:
        return self.count

    def select(self, i: int) -> int:
        """The ``i``-th number."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.high[block * BLOCK : (block + 1) * BLOCK], bitorder="little")
        place = block * BLOCK * 8 + int(np.flatnonzero(bits)[i - int(self.before[block])])
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8 : (first + self.low_bits) // 8 + 1].tobytes(), "little")
        return (place - i) << self.low_bits | (window >> first % 8) & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All numbers at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        bits = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits]
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(self.count)) << self.low_bits) + low

    def to_bytes(self) -> bytes:
        return _HEADER.pack(self.count, len(self.high), self.low_bits) + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, int]:
        """The sequence at the start of ``data``, and how many bytes it takes."""
        count, high_bytes, low_bits = _HEADER.unpack_from(data)
        middle = _HEADER.size + high_bytes
        end = middle + (count * low_bits + 7) // 8
        raw = np.frombuffer(data, np.uint8)
        return cls(count, low_bits, raw[middle:end], raw[_HEADER.size : middle]), end
