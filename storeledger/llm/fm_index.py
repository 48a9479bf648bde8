"""A compressed FM-index: the Burrows-Wheeler transform in a wavelet tree of packed bits.

The tree holds one row of bits per binary digit of the symbols, with a running
count per 64 bits. Counting a symbol before a position takes one look-up per
row. Backward search extends matches to the left, one symbol a step, for many
patterns at once.
"""

from __future__ import annotations

import numpy as np

from storeledger.llm.suffix_order import SuffixOrder


class FmIndex:
    """Counts how often patterns occur in a set of strings."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        self.codes, self.size = symbols + len(ends), len(symbols)
        self.codes[ends] = np.arange(len(ends))      # string ends come first and are all different
        row = self.codes[SuffixOrder(symbols, ends).order - 1]
        self.rows: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for digit in range(max(1, int(row.max(initial=0)).bit_length()) - 1, -1, -1):
            bits = (row >> digit & 1).astype(np.uint8)
            packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view("<u8")
            counts = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))[:-1].astype(np.int32)
            zeros = len(bits) - int(bits.sum())
            self.rows.append((digit, packed, counts, zeros))
            row = np.concatenate((row[bits == 0], row[bits == 1]))
        counts = np.bincount(self.codes)
        self.first = np.concatenate(([0], np.cumsum(counts)))

    def _before(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many of each code stand before each position of the transform."""
        start = np.zeros(len(at), np.int64)
        for digit, packed, counts, zeros in self.rows:
            one = (codes >> digit & 1).astype(bool)
            both = []
            for place in (at, start):
                word = place >> 6
                mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
                ones = counts[word] + np.bitwise_count(packed[word] & mask)
                both.append(np.where(one, zeros + ones, place - ones))
            at, start = both
        return at - start

    def counts(self, stops: np.ndarray, length: int) -> np.ndarray:
        """Matching statistics, cut at `length`: for each stop, how many symbols up to it still occur twice.

        Searches backwards from all stops at once; a search ends when its match
        becomes unique or reaches `length`.
        """
        out = np.zeros(len(stops), np.int64)
        live = np.arange(len(stops))
        low, high = np.zeros(len(stops), np.int64), np.full(len(stops), self.size)
        for step in range(length):
            codes = self.codes[stops[live] - 1 - step]
            low = self.first[codes] + self._before(codes, low)
            high = self.first[codes] + self._before(codes, high)
            more = high - low > 1
            live, low, high = live[more], low[more], high[more]
            out[live] += 1
        return out
