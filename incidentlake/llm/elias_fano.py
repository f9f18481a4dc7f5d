"""Elias-Fano sequences and the n-gram trie built from them, in numpy."""

from __future__ import annotations

import mmap

import numpy as np

_ONE = np.uint64(1)


def _select(words: np.ndarray, before: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Place of the k-th set bit (from 0) of a bit vector; ``before`` counts set bits ahead of each word."""
    at = np.searchsorted(before, k, "right") - 1
    rest, word, place = k - before[at], words[at], np.zeros(len(k), np.int64)
    for step in (32, 16, 8, 4, 2, 1):
        here = np.bitwise_count((word >> place.astype(np.uint64)) & ((_ONE << np.uint64(step)) - _ONE)).astype(np.int64)
        beyond = rest >= here
        rest -= here * beyond
        place += step * beyond
    return at * 64 + place


class EliasFano:
    """A non-decreasing sequence of unsigned numbers: packed low bits, and high bits in unary."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = n = len(values)
        top = int(values[-1]) if n else 0
        self.low_bits = max(0, min(56, (top // max(n, 1)).bit_length() - 1))
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        self.highest = int(high[-1]) if n else -1
        unary = np.zeros((n + self.highest + 2 + 63) // 64 * 64, np.uint8)
        unary[high + np.arange(n)] = 1
        self.high = np.packbits(unary, bitorder="little").view(np.uint64)
        low = (values[:, None] >> np.arange(self.low_bits, dtype=np.uint64) & _ONE).astype(np.uint8)
        self.low = np.concatenate((np.packbits(low.reshape(-1), bitorder="little"), np.zeros(8, np.uint8)))
        self._count()

    def _count(self) -> None:
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        self.ones = np.concatenate(([0], ones[:-1]))
        self.zeros = np.arange(len(self.high), dtype=np.int64) * 64 - self.ones

    def _low(self, i: np.ndarray) -> np.ndarray:
        bit = i * self.low_bits
        unaligned = np.ndarray((len(self.low) - 7,), "<u8", self.low, strides=(1,))
        return unaligned[bit >> 3] >> (bit & 7).astype(np.uint64) & ((_ONE << np.uint64(self.low_bits)) - _ONE)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        high = _select(self.high, self.ones, i) - i
        return high.astype(np.uint64) << np.uint64(self.low_bits) | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value in a sequence without repeats, -1 where it is missing."""
        found = np.full(len(values), -1, np.int64)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        ask = np.flatnonzero((high >= 0) & (high <= self.highest))
        high, low = high[ask], values[ask] & ((_ONE << np.uint64(self.low_bits)) - _ONE)
        end = _select(~self.high, self.zeros, high) - high
        at = np.where(high > 0, _select(~self.high, self.zeros, np.maximum(high - 1, 0)) - high + 1, 0)
        while len(ask):
            open_ = at < end
            ask, low, at, end = ask[open_], low[open_], at[open_], end[open_]
            middle = (at + end) // 2
            here = self._low(middle)
            hit, less = here == low, here < low
            found[ask[hit]] = middle[hit]
            at, end = np.where(less, middle + 1, at), np.where(less, end, middle)
            ask, low, at, end = ask[~hit], low[~hit], at[~hit], end[~hit]
        return found


class Level:
    """One level of a trie of n-grams: contexts, pointers to their successors, and quantised weights.

    A successor's weight is its smoothed share; a context's weight is what it
    leaves to the next shorter context.  That counts for ``prior`` occurrences,
    or by Witten-Bell smoothing for as many as the context has successors.  Both are logarithms
    in steps of 1/1024 bit.  All arrays lie in one memory map.
    """

    ABSENT = 65_535

    def __init__(self, grams: np.ndarray, counts: np.ndarray, bits: int = 8, prior: int | None = None):
        """``grams`` ascend; the lowest ``bits`` (at most 32) are the successor, the rest its context."""
        self.bits = bits
        contexts, starts = np.unique(grams >> np.uint64(bits), return_index=True)
        bounds = np.append(starts, len(grams)).astype(np.int64)
        kinds = np.diff(bounds)
        total = np.add.reduceat(counts, starts) if len(starts) else np.zeros(0, np.int64)
        left = kinds if prior is None else np.full(len(kinds), prior)
        self.contexts, self.pointers = EliasFano(contexts), EliasFano(bounds)
        arrays = [self.contexts.high, self.contexts.low, self.pointers.high, self.pointers.low, self._successor(grams),
                  self.quantise(counts / np.repeat(total + left, kinds)), self.quantise(left / np.maximum(total + left, 1))]
        places = np.cumsum([0, *((a.nbytes + 7) // 8 * 8 for a in arrays)])
        memory = mmap.mmap(-1, max(int(places[-1]), 8))
        mapped = []
        for array, place in zip(arrays, places.tolist()):
            view = np.frombuffer(memory, array.dtype, len(array), place)
            view[:] = array
            mapped.append(view)
        (self.contexts.high, self.contexts.low, self.pointers.high, self.pointers.low, self.successors, self.shares, self.rests) = mapped

    def _successor(self, grams: np.ndarray) -> np.ndarray:
        return (grams & ((_ONE << np.uint64(self.bits)) - _ONE)).astype(np.uint8 if self.bits <= 8 else np.uint32)

    @staticmethod
    def quantise(weights: np.ndarray) -> np.ndarray:
        return np.minimum(np.rint(-1024 * np.log2(weights)), Level.ABSENT - 1).astype(np.uint16)

    def ask(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quantised (share, rest) of each n-gram: ``ABSENT`` for an unknown successor, rest 0 (all of it) for an unknown context."""
        shares, rests = np.full(len(grams), self.ABSENT, np.uint16), np.zeros(len(grams), np.uint16)
        context = self.contexts.find(grams >> np.uint64(self.bits))
        known = np.flatnonzero(context >= 0)
        context, successor = context[known], self._successor(grams[known])
        rests[known] = self.rests[context]
        low, high = (self.pointers[context + k].astype(np.int64) for k in (0, 1))
        while len(known):
            middle = (low + high) // 2
            here = self.successors[middle]
            hit, less = here == successor, here < successor
            shares[known[hit]] = self.shares[middle[hit]]
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
            onward = ~hit & (low < high)
            known, successor, low, high = known[onward], successor[onward], low[onward], high[onward]
        return shares, rests
