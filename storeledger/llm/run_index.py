"""A run-length index: the runs of a Burrows-Wheeler transform with a text sample at each run's start.

Within a run of the transform, the suffix before a position in suffix order
moves along with the position, and the length they share shrinks by one per
step. So one sample per run (text position, the position before it in suffix
order, and the length shared) gives the matching statistics of the whole text
in one stream. Repetitive texts have few runs.
"""

from __future__ import annotations

import numpy as np

from storeledger.llm.suffix_order import SuffixOrder


class RunIndex:
    """Samples at run starts, in text order: position, its neighbour in suffix order, and the length shared."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        suffixes = SuffixOrder(symbols, ends)
        self.size, order = suffixes.size, suffixes.order
        before = symbols[order - 1]    # the transform; each string's start is a run of its own
        starts = np.nonzero(np.concatenate(([True], (before[1:] != before[:-1]) | (before[1:] == 0))))[0]
        at, other = order[starts], order[starts - 1]
        shared = suffixes.shared(at, other)
        shared[0] = 0                  # the first suffix has no neighbour
        by_text = np.argsort(at)
        self.at, self.other, self.shared = at[by_text], other[by_text], shared[by_text]

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """For each text position: where else its longest match before it in suffix order starts, and its length."""
        positions = np.arange(self.size)
        run = np.searchsorted(self.at, positions, "right") - 1
        gone = positions - self.at[run]
        return self.other[run] + gone, self.shared[run] - gone

    def repeated(self, length: int) -> np.ndarray:
        """Whether the `length` symbols from each position on also start anywhere else."""
        other, shared = self.matches()
        found = shared >= length
        found[other[found]] = True
        return found
