"""Elias-Fano sequences: sorted integers in little more than the bits their gaps need, open to direct access.

A value is cut in two. The lower bits are stored as they are. The upper parts are
written in unary in one bit vector: bit (upper part + index) is set for each
value. The k-th set bit then gives the k-th value back, and the zeros before it
say where values of a given upper part begin, which makes searching direct too.
Values count from the first one, so that those of a narrow range spread over all
upper parts, too, and few share one.
All methods work on whole arrays, and all parts are plain arrays that can be
mapped from a file.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ONE, _BYTE = np.uint64(1), np.uint64(0xFF)
_BYTES, _TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
_EACH_2, _EACH_4, _EACH_8 = np.uint64(0x5555555555555555), np.uint64(0x3333333333333333), np.uint64(0x0F0F0F0F0F0F0F0F)

#: At 8 * byte + k, the place of the byte's set bit that has k set bits before it.
_BIT_OF_BYTE = np.argsort(~np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(bool), axis=1, kind="stable").ravel()


def pack(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` bits of each value, one after the other, and a spare word."""
    words = np.zeros(len(values) * bits // 64 + 2, np.uint64)
    for k in range(0, len(values), 1 << 14):
        some = values[k : k + (1 << 14)]
        flat = ((some[:, None] >> np.arange(bits, dtype=np.uint64)) & _ONE).astype(np.uint8)
        packed = np.packbits(flat.ravel(), bitorder="little")
        words.view(np.uint8)[k * bits // 8 : k * bits // 8 + len(packed)] = packed
    return words


def unpack(words: np.ndarray, index: np.ndarray, bits: int) -> np.ndarray:
    """The values at these places of what ``pack`` returned for at least one bit a value."""
    bit = index * bits
    word, shift = bit >> 6, (bit & 63).astype(np.uint64)
    # Two shifts, as one by 64 is not defined.
    both = words[word] >> shift | words[word + 1] << (np.uint64(63) - shift) << _ONE
    return both & np.uint64((1 << bits) - 1)


def _select(words: np.ndarray, before: np.ndarray, rank: np.ndarray, flip: int = 0) -> np.ndarray:
    """Position of the set bit that has ``rank`` set bits before it; ``before`` counts them up to each word.

    With all bits of ``flip`` set, that of the clear bit, with clear bits counted.
    """
    at = np.searchsorted(before, rank.astype(before.dtype), "right") - 1
    word, left = words[at] ^ np.uint64(flip), (rank - before[at]).astype(np.uint64)
    # Each byte of ``sums`` counts the set bits of the word up to and including that byte.
    sums = word - (word >> _ONE & _EACH_2)
    sums = (sums & _EACH_4) + (sums >> np.uint64(2) & _EACH_4)
    sums = (sums + (sums >> np.uint64(4)) & _EACH_8) * _BYTES
    shift = np.bitwise_count((left * _BYTES | _TOPS) - sums & _TOPS).astype(np.uint64) << np.uint64(3)
    left -= sums << np.uint64(8) >> shift & _BYTE
    return at * 64 + shift.astype(np.int64) + _BIT_OF_BYTE[(word >> shift & _BYTE) << np.uint64(3) | left]


@dataclass
class EliasFano:
    size: int
    low_bits: int
    start: int
    span: int
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray | None  # for reading by place
    zeros: np.ndarray | None  # for searching

    @classmethod
    def of(cls, values: np.ndarray, bits: int) -> EliasFano:
        """Encode sorted unsigned values of at most ``bits`` bits."""
        values = values.astype(np.uint64)
        start, last = (int(values[0]), int(values[-1])) if len(values) else (0, 0)
        values, bits = values - np.uint64(start), min(bits, (last - start).bit_length())
        low_bits = max(0, bits - max(1, len(values)).bit_length())
        upper = (values >> np.uint64(low_bits)).astype(np.int64)
        flags = np.zeros((len(values) + (1 << (bits - low_bits)) + 64) // 64 * 64, np.uint8)
        flags[upper + np.arange(len(values))] = 1
        high = np.packbits(flags, bitorder="little").view(np.uint64)
        ones = np.cumsum(np.append(0, np.bitwise_count(high)[:-1]), dtype=np.int64)
        zeros = np.arange(len(high)) * 64 - ones
        return cls(len(values), low_bits, start, last - start, pack(values, low_bits), high, ones.astype(np.uint32), zeros.astype(np.uint32))

    def _lower(self, index: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(index), np.uint64)
        return unpack(self.low, index, self.low_bits)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at these places."""
        upper = _select(self.high, self.ones, index) - index
        return (upper.astype(np.uint64) << np.uint64(self.low_bits) | self._lower(index)) + np.uint64(self.start)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1 where the sequence does not hold it."""
        if not self.size:
            return np.full(len(values), -1)
        ahead = values - np.uint64(self.start)
        inside = ahead <= np.uint64(self.span)
        ahead *= inside
        upper = (ahead >> np.uint64(self.low_bits)).astype(np.int64)
        wanted = ahead & np.uint64((1 << self.low_bits) - 1)
        # Values of one upper part are the set bits that follow the clear bit of the part before.
        at = np.where(upper > 0, _select(self.high, self.zeros, np.maximum(upper - 1, 0), 2**64 - 1) + 1, 0)
        found, open_ = np.full(len(values), -1), np.flatnonzero(inside)
        while len(open_ := open_[self._is_set(at[open_])]):
            index = at[open_] - upper[open_]
            here = self._lower(index)
            hit = here == wanted[open_]
            found[open_[hit]] = index[hit]
            open_ = open_[here < wanted[open_]]
            at[open_] += 1
        return found

    def _is_set(self, position: np.ndarray) -> np.ndarray:
        return (self.high[position >> 6] >> (position & 63).astype(np.uint64) & _ONE).astype(bool)
