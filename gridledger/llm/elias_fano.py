"""Sorted integers in little more than the fewest bits, searched without being unpacked.

A value's low bits are stored as they are, its high part in unary: for each possible high part the
bits hold a one per value and then a zero.  All parts are views of one buffer, which may be a
memory-mapped file.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQQ")  # values, low bits, bytes of the unary part
#: Searches that are worked on at once.
_AT_ONCE = 1 << 18


def pack_bits(values: np.ndarray, bits: int) -> bytes:
    """Each value in `bits` bits, the lowest first, and 8 spare bytes at the end."""
    out = []
    for at in range(0, len(values), _AT_ONCE):
        raw = np.unpackbits(values[at : at + _AT_ONCE].astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        out.append(np.packbits(raw[:, :bits], bitorder="little").tobytes())
    return b"".join(out) + bytes(8)


def take_bits(data: np.ndarray, places: np.ndarray, bits: int) -> np.ndarray:
    """The values at some places of packed bits, for up to 57 bits a value."""
    if not bits or not len(places):
        return np.zeros(len(places), np.uint64)
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first = places.astype(np.uint64) * np.uint64(bits)
    return (windows[first >> np.uint64(3)] >> (first & np.uint64(7))) & np.uint64((1 << bits) - 1)


#: For each byte, the places of its ones, the lowest first.
_ONES = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"), axis=1, kind="stable")


def _select(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The place of the one number `rank`, counted from 0, in each 64-bit word."""
    parts = words.view(np.uint8).reshape(-1, 8)
    ends = np.cumsum(np.bitwise_count(parts), axis=1, dtype=np.uint8)
    rows, part = np.arange(len(words)), (ends > ranks[:, None]).argmax(axis=1)
    earlier = np.where(part > 0, ends[rows, part - 1], 0)
    return part * 8 + _ONES[parts[rows, part], ranks - earlier]


class EliasFano:
    """Successor search in a packed sorted sequence."""

    def __init__(self, buffer: np.ndarray):
        self.size, self.bits, unary = _HEAD.unpack(buffer[: _HEAD.size].tobytes())
        self.unary = buffer[_HEAD.size : _HEAD.size + unary].view("<u8")
        self.low = buffer[_HEAD.size + unary :]
        #: Zeros up to the end of each word of the unary part.
        self.zeros = np.cumsum(64 - np.bitwise_count(self.unary).astype(np.int64))
        self.ones = 64 * np.arange(1, len(self.unary) + 1) - self.zeros

    @staticmethod
    def pack(values: np.ndarray, universe: int) -> bytes:
        """Pack ascending values below `universe`."""
        bits = max(0, (universe // max(1, len(values))).bit_length() - 1)
        high = (values >> np.uint64(bits)).astype(np.int64)
        unary = np.zeros(-(-(len(values) + (universe >> bits) + 2) // 64) * 64, np.uint8)
        unary[high + np.arange(len(values))] = 1
        packed = np.packbits(unary, bitorder="little").tobytes()
        return _HEAD.pack(len(values), bits, len(packed)) + packed + pack_bits(values, bits)

    def _before(self, high: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part: the ones before the high-th zero."""
        word = np.searchsorted(self.zeros, high)
        rest = high - np.where(word > 0, self.zeros[word - 1], 0)
        inside = _select(~self.unary[word], np.maximum(rest - 1, 0))
        return np.where(high > 0, word * 64 + inside + 1 - high, 0)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The elements at some places."""
        out = np.empty(len(places), np.int64)
        for at in range(0, len(places), _AT_ONCE):
            part = places[at : at + _AT_ONCE]
            word = np.searchsorted(self.ones, part, "right")
            rest = part - np.where(word > 0, self.ones[word - 1], 0)
            inside = _select(self.unary[word], rest)
            out[at : at + _AT_ONCE] = ((word * 64 + inside - part) << self.bits) | take_bits(self.low, part, self.bits).astype(np.int64)
        return out

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value, the place of the first element that isn't smaller, and whether it is equal."""
        places, equal = np.empty(len(wanted), np.int64), np.zeros(len(wanted), bool)
        for at in range(0, len(wanted), _AT_ONCE):
            part = wanted[at : at + _AT_ONCE].astype(np.uint64)
            high = (part >> np.uint64(self.bits)).astype(np.int64)
            low = part & np.uint64((1 << self.bits) - 1)
            left, end = self._before(high), self._before(high + 1)
            right = end.copy()
            while (open_ := np.flatnonzero(left < right)).size:
                middle = (left[open_] + right[open_]) // 2
                smaller = take_bits(self.low, middle, self.bits) < low[open_]
                left[open_[smaller]] = middle[smaller] + 1
                right[open_[~smaller]] = middle[~smaller]
            places[at : at + _AT_ONCE] = left
            found = np.flatnonzero(left < end)
            equal[at + found] = take_bits(self.low, left[found], self.bits) == low[found]
        return places, equal
