"""A word-level FM-index: finds every place of many phrases in a text at once.

The text is an array of word numbers from 1 up; 0 is a break that no phrase crosses.
Its suffixes are sorted, and what stands before each of them is kept as a wavelet
matrix, whose ranks lead a backward search from the last word of a phrase to its
first.  Of the suffixes' positions only a sample is stored; the others are found by
stepping back to the next sampled one.
"""

from __future__ import annotations

import numpy as np

#: One position in this many is stored.
SAMPLE = 16


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.  The text ends with a break.

    Breaks differ from each other and come before all words, so a comparison ends at
    the first of them.  Each pass doubles the number of compared words, and only the
    suffixes that are still tied take part.
    """
    size = len(text)
    is_break = text == 0
    breaks = int(is_break.sum())
    order_of = np.where(is_break, np.cumsum(is_break) - 1, text.astype(np.int64) + breaks)
    bits = int(order_of.max()).bit_length()
    depth = min(size, 62 // max(bits, 1))
    key = order_of.copy()
    for i in range(1, depth):
        key <<= bits
        key[:size - i] |= order_of[i:]
    suffixes = np.argsort(key)
    rank = np.empty(size, np.int64)
    rows = np.arange(size)
    key = key[suffixes]
    while True:
        first = np.ones(len(rows), bool)
        first[1:] = key[1:] != key[:-1]
        start = rows[np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))]
        rank[suffixes[rows]] = start
        tied = ~first
        tied[:-1] |= ~first[1:]
        rows = rows[tied]
        if not len(rows):
            return suffixes
        here = suffixes[rows]
        # tied suffixes agree in ``depth`` words without a break, so the text goes on behind them
        key = (rank[here] << 32) | rank[here + depth]
        order = np.argsort(key)
        suffixes[rows] = here[order]
        key = key[order]
        depth *= 2


class WordIndex:
    """The index of one text of at most 2**31 words, which ends with a break."""

    def __init__(self, text: np.ndarray, words: int):
        suffixes = sort_suffixes(text)
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=words + 1))])
        stored = (suffixes % SAMPLE == 0) | (text[suffixes - 1] == 0)  # no step leads across a break
        self.stored_rows, self.places = np.flatnonzero(stored), suffixes[stored]
        self._build(text[suffixes - 1], words)

    def _build(self, before: np.ndarray, words: int) -> None:
        """One level for each bit of the word numbers, highest first: its bits and their running count."""
        self.levels = []
        for bit in reversed(range(max(words.bit_length(), 1))):
            ones = (before >> bit) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
            count = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, count, len(before) - int(ones.sum())))
            before = np.concatenate([before[~ones], before[ones]])
        self.origin = self._descend(np.arange(words + 1), np.zeros(words + 1, np.int64))

    @staticmethod
    def _ones(packed: np.ndarray, count: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How many bits are set before each row."""
        below = (np.uint64(1) << (rows & 63).astype(np.uint64)) - np.uint64(1)
        return count[rows >> 6] + np.bitwise_count(packed[rows >> 6] & below)

    def _descend(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, packed, count, zeros in self.levels:
            ones = self._ones(packed, count, rows)
            rows = np.where((words >> bit) & 1 == 1, zeros + ones, rows - ones)
        return rows

    def _step(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The row that a boundary moves to when ``words`` are put before the suffixes."""
        return self.first_row[words] + self._descend(words, rows) - self.origin[words]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: the number of the phrase and its position in the text.

        ``phrases`` has one row each, filled up with 0 on the left.
        """
        found = np.arange(len(phrases))
        low = self.first_row[phrases[:, -1]]
        high = self.first_row[phrases[:, -1] + 1]
        done = []
        for column in range(phrases.shape[1] - 2, -2, -1):
            some = high > low
            found, low, high = found[some], low[some], high[some]
            ended = phrases[found, column] == 0 if column >= 0 else np.ones(len(found), bool)
            done.append((found[ended], low[ended], high[ended]))
            found, low, high = found[~ended], low[~ended], high[~ended]
            if not len(found):
                break
            words = phrases[found, column]
            low, high = self._step(words, low), self._step(words, high)
        found, low, high = (np.concatenate(x) for x in zip(*done))
        sizes = high - low
        rows = np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        return np.repeat(found, sizes), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in these rows."""
        result, left, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            at = np.minimum(np.searchsorted(self.stored_rows, rows), len(self.stored_rows) - 1)
            known = self.stored_rows[at] == rows
            result[left[known]] = self.places[at[known]] + steps
            left, rows = left[~known], rows[~known]
            words, place = np.zeros(len(rows), np.int64), rows
            for bit, packed, count, zeros in self.levels:  # read the word before the suffix on the way down
                one = (packed[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
                ones = self._ones(packed, count, place)
                words |= one.astype(np.int64) << bit
                place = np.where(one, zeros + ones, place - ones)
            rows, steps = self.first_row[words] + place - self.origin[words], steps + 1
        return result
