"""Sorting all suffixes of a set of short strings, with numpy."""

from __future__ import annotations

import numpy as np


class SuffixOrder:
    """The suffixes of some strings in order, and how much any two of them share.

    `symbols` are numbers from 1, with 0 at `ends`, the positions that close a
    string. A suffix stops at its string's end; equal suffixes are ordered by
    string. Suffixes are first ranked by as many symbols as fit one machine
    word, then by twice as many each round. Only those still tied are sorted
    again.
    """

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        n = self.size = len(symbols)
        string = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
        self.symbols, self.left = symbols, ends[string] - np.arange(n)
        bits = int(symbols.max(initial=1)).bit_length()
        key, reach = symbols.astype(np.uint64), 1
        while 2 * reach * bits <= 64:
            after = key[reach:]
            key = key << np.uint64(reach * bits)
            key[:-reach] |= after
            reach *= 2
        past = np.maximum(reach - 1 - self.left, 0)  # symbols of the next string don't count
        key = key >> (past * bits).astype(np.uint64) << (past * bits).astype(np.uint64)
        self.first = reach
        rank = np.zeros(n, np.int64)
        order = np.argsort(key)
        starts = np.concatenate(([True], key[order[1:]] != key[order[:-1]]))
        rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
        self.levels = [rank.astype(np.int32)]
        tied = order[~(starts & np.append(starts[1:], True))]
        while len(tied):
            inside = self.left[tied] >= reach
            after = string[tied]
            after[inside] = rank[tied[inside] + reach] + len(ends)
            old = rank[tied]
            order = np.argsort(old * (n + len(ends)) + after)
            tied, old, after = tied[order], old[order], after[order]
            place = np.arange(len(tied))
            group = np.concatenate(([True], old[1:] != old[:-1]))
            part = group | np.concatenate(([True], after[1:] != after[:-1]))
            shift = np.maximum.accumulate(np.where(part, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
            rank[tied] = old + shift
            tied = tied[~(part & np.append(part[1:], True))]
            reach *= 2
            self.levels.append(rank.astype(np.int32))
        self.order = np.empty(n, np.int64)
        self.order[rank] = np.arange(n)

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at `a` and `b` have in common."""
        most = np.minimum(self.left[a], self.left[b])
        out = np.zeros(len(a), np.int64)
        for i in range(len(self.levels) - 1, -1, -1):
            live = np.nonzero(out < most)[0]
            same = live[self.levels[i][a[live] + out[live]] == self.levels[i][b[live] + out[live]]]
            out[same] += self.first << i
        for _ in range(self.first - 1):
            live = np.nonzero(out < most)[0]
            same = live[self.symbols[a[live] + out[live]] == self.symbols[b[live] + out[live]]]
            if not len(same):
                break
            out[same] += 1
        return np.minimum(out, most)
