"""Sorted whole numbers in little more than two bits each plus what their spread needs, searched in place.

Each number is cut into low bits, packed one after the other, and a high part, written in unary. Both lie
in anonymous memory maps outside the Python heap. All searches take arrays and answer them together.
"""

from __future__ import annotations

import mmap

import numpy as np

U64 = np.uint64


#: Numbers packed at once, which bounds the memory that packing needs.
BLOCK = 1 << 18


def mapped(values: np.ndarray) -> np.ndarray:
    """A copy of ``values`` in a memory map of its own."""
    copy = mapped_zeros(len(values), values.dtype)
    copy[:] = values
    return copy


def mapped_zeros(count: int, kind: np.dtype | type) -> np.ndarray:
    return np.frombuffer(mmap.mmap(-1, max(count * np.dtype(kind).itemsize, 1)), kind, count)


def _put(packed: np.ndarray, places: np.ndarray, parts: np.ndarray) -> None:
    """Write each part at its bit position in 64-bit words; positions rise and parts don't overlap."""
    word, shift = places >> 6, (places & 63).astype(U64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    packed[word[first]] |= np.bitwise_or.reduceat(parts << shift, first)
    last = np.append(first[1:], len(word)) - 1
    packed[word[last] + 1] |= (parts[last] >> U64(1)) >> (U64(63) - shift[last])


def _select(words: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """Place of the nth set bit, counted from 0, in each 64-bit word."""
    place = np.zeros(len(words), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(words & U64((1 << half) - 1)).astype(np.int64)
        above = ones <= nth
        nth = nth - ones * above
        words = words >> (above * half).astype(U64)
        place += above * half
    return place


class EliasFano:
    """A rising sequence of unsigned 64-bit numbers."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(U64, copy=False)
        self.size = len(values)
        spread = int(values[-1]) // self.size if self.size else 0
        self.width = max(spread.bit_length() - 1, 0)
        self.buckets = (int(values[-1]) >> self.width) + 1 if self.size else 0
        self.low = mapped_zeros((self.size * self.width >> 6) + 2, U64) if self.width else None
        self.high = mapped_zeros((self.size + self.buckets >> 6) + 2, U64)
        for start in range(0, self.size, BLOCK):
            block = values[start:start + BLOCK]
            places = np.arange(start, start + len(block))
            _put(self.high, (block >> U64(self.width)).astype(np.int64) + places, np.ones(len(block), U64))
            if self.low is not None:
                _put(self.low, places * self.width, block & U64((1 << self.width) - 1))
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        self.ones = mapped(np.concatenate([[0], ones]))
        self.zeros = mapped(np.arange(len(ones) + 1, dtype=np.int64) * 64 - self.ones)

    def _low(self, places: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.zeros(len(places), U64)
        bit = places * self.width
        word, shift = bit >> 6, (bit & 63).astype(U64)
        both = (self.low[word] >> shift) | ((self.low[word + 1] << U64(1)) << (U64(63) - shift))
        return both & U64((1 << self.width) - 1)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        word = np.searchsorted(self.ones, places, "right") - 1
        high = word * 64 + _select(self.high[word], places - self.ones[word]) - places
        return (high.astype(U64) << U64(self.width)) | self._low(places)

    def _bucket_end(self, bucket: np.ndarray) -> np.ndarray:
        """How many numbers have a high part of at most ``bucket``."""
        word = np.searchsorted(self.zeros, bucket, "right") - 1
        return word * 64 + _select(~self.high[word], bucket - self.zeros[word]) - bucket

    def find(self, values: np.ndarray, first: np.ndarray | None = None, last: np.ndarray | None = None) -> np.ndarray:
        """Place of each value, or -1 where it is missing.

        The search goes for the least number that isn't below the value, from place ``first`` up to before ``last``.
        """
        found = np.full(len(values), -1)
        bucket = (values >> U64(self.width)).astype(np.int64)
        inside = (bucket >= 0) & (bucket < self.buckets)
        if first is not None:
            inside &= first < last
        asked = np.flatnonzero(inside)
        if not len(asked):
            return found
        bucket, low = bucket[asked], values[asked] & U64((1 << self.width) - 1)
        left, right = np.zeros(len(asked), np.int64), self._bucket_end(bucket)
        later = bucket > 0
        left[later] = self._bucket_end(bucket[later] - 1)
        if first is not None:
            left, right = np.maximum(left, first[asked]), np.minimum(right, last[asked])
        end = right.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            below = self._low(middle) < low[active]
            left[active[below]] = middle[below] + 1
            right[active[~below]] = middle[~below]
            active = active[left[active] < right[active]]
        hit = np.flatnonzero(left < end)
        hit = hit[self._low(left[hit]) == low[hit]]
        found[asked[hit]] = left[hit]
        return found
