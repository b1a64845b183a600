"""A compressed full-text index of number sequences, searched for many patterns at once.

The index holds the Burrows-Wheeler transform of all sequences in a wavelet matrix: one
bit vector for each bit of a symbol, with counts at every 64th place.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits that tell how many ones precede a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[:len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)])[:-1]
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` ordered by the ``depth`` symbols from there on, by doubling."""
    rank, reach = text.astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-reach] = rank[reach:] + 1
        both = rank * (int(rank.max(initial=0)) + 2) + following
        order = np.argsort(both, kind="stable")
        ordered = both[order]
        reach *= 2
        if reach >= depth:
            return order
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)


class FMIndex:
    """Sequences, each with a number of copies, indexed for patterns of up to ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, copies: np.ndarray, depth: int):
        """``symbols``: all sequences one after the other."""
        self.alphabet, coded = np.unique(symbols, return_inverse=True)
        # Symbol 0 ends every sequence, so no pattern runs on into the next.
        ends = np.cumsum(lengths)
        self.text = np.insert(coded + 1, ends, 0)
        self.begins = np.concatenate([[0], ends[:-1]]) + np.arange(len(lengths))
        order = suffix_order(self.text, depth + 1)
        self.weight = np.concatenate([[0], np.cumsum(np.repeat(copies, lengths + 1)[order])])
        last = self.text[order - 1]  # the symbol before each suffix
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=len(self.alphabet) + 1))])
        self.levels: list[tuple[int, BitVector]] = []
        for bit in reversed(range(max(1, int(len(self.alphabet)).bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones)))
            last = np.concatenate([last[~ones], last[ones]])
        every = np.arange(len(self.alphabet) + 1)
        self.origin = self._descend(every, np.zeros(len(every), np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, vector in self.levels:
            ones = vector.ones(at)
            at = np.where(symbol >> bit & 1, vector.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that begin with ``symbol`` and then the pattern of range (low, high)."""
        both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        shift = self.first[symbol] - self.origin[symbol]
        return both[:len(low)] + shift, both[len(low):] + shift

    def repeats(self, sequences: np.ndarray, lengths: np.ndarray, shortest: int) -> np.ndarray:
        """Which runs of ``shortest`` symbols in the given indexed sequences occur twice or more.

        Returns a bit mask for each sequence: bit i stands for the run that begins at i.
        Each sequence is matched from its end towards its beginning for as long as the
        match occurs twice.  A break settles all runs beyond it.  The runs left all begin
        at the break or before and reach place ``shortest``; if what lies between occurs
        once, none of them repeats, so that is tried first.
        """
        masks = np.zeros(len(sequences), np.int64)
        begin, size = self.begins[sequences], len(self.text)
        todo = np.flatnonzero(lengths >= shortest)
        end, at = lengths[todo].copy(), lengths[todo].copy()
        goal, later = np.full(len(todo), -1), end  # where a trial ends, and the end to go on from after it
        low, high = np.zeros(len(todo), np.int64), np.full(len(todo), size)
        while len(todo):
            low, high = self.extend(self.text[begin[todo] + at - 1], low, high)
            good = self.weight[high] - self.weight[low] >= 2
            at = at - good
            trial = goal >= 0
            passed = trial & good & (at == goal)
            broke = ~trial & ~good
            found = ~trial & (~good | (at == 0)) & (end - at >= shortest)
            masks[todo[found]] |= (1 << (end[found] - shortest + 1)) - (1 << at[found])
            following = np.minimum(at + shortest - 1, end - 1)
            ended = (trial & ~good) | (~trial & good & (at == 0)) | (broke & (following < shortest))
            tried = broke & (at <= shortest)
            later = np.where(broke, following, later)
            goal = np.where(tried, at - 1, np.where(passed, -1, goal))
            end = np.where(passed | broke, later, end)
            afresh = passed | broke
            at = np.where(tried, shortest, np.where(afresh, end, at))
            low, high = np.where(afresh, 0, low), np.where(afresh, size, high)
            todo, end, at, goal, later, low, high = (x[~ended] for x in (todo, end, at, goal, later, low, high))
        return masks
