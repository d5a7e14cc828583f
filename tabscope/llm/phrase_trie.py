"""A double-array trie over phrases of word numbers, followed from all places of a text at once."""

from __future__ import annotations

import numpy as np


class PhraseTrie:
    """Phrases of one length, given as distinct rows of word numbers from 1 up.

    Words are renumbered and spelled in bytes, so a state has at most 256 children.
    They lie at ``base[state] + byte``, and ``parent`` there names the state that owns
    the place (-1 if free).  State 0 is the root.
    """

    def __init__(self, phrases: np.ndarray):
        self.size = phrases.shape[1]
        self.words = np.unique(phrases)
        numbers = np.searchsorted(self.words, phrases) + 1
        order = np.lexsort(numbers.T[::-1])
        self.phrases, numbers = phrases[order], numbers[order]
        self.shifts = range(8 * ((len(self.words).bit_length() - 1) // 8), -1, -8)
        self.base, self.parent = np.zeros(1024, np.int32), np.full(1024, -1, np.int32)
        self.parent[0] = 0
        state = np.zeros(len(phrases), np.int64)
        for column in range(self.size):
            for shift in self.shifts:
                state = self._add_children(state, (numbers[:, column] >> shift) & 255)
        self.phrase_at = np.zeros(len(self.base), np.int32)
        self.phrase_at[state] = np.arange(len(phrases))

    def _add_children(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """Give every pair of state and next byte a place of its own, and return the places."""
        new = np.append(True, (state[1:] != state[:-1]) | (byte[1:] != byte[:-1]))
        parents, bytes_ = state[new], byte[new]
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        self.free_from = 1
        places = np.empty(len(parents), np.int64)
        for i in np.argsort(-sizes, kind="stable")[:int((sizes > 1).sum())]:  # the largest families first
            own = slice(starts[i], starts[i] + sizes[i])
            places[own] = self._room_for(bytes_[own])
            self.parent[places[own]] = parents[own]
        alone = starts[sizes == 1]
        self._grow(len(alone) + int((self.parent >= 0).sum()) + 512)
        places[alone] = np.flatnonzero(self.parent < 0)[256:256 + len(alone)]  # far enough up for any byte
        self.parent[places[alone]] = parents[alone]
        self.base[parents] = places - bytes_
        self._grow(int(self.base.max()) + 257)
        return places[np.cumsum(new) - 1]

    def _grow(self, size: int) -> None:
        if size > len(self.parent):
            more = max(size, len(self.parent) * 5 // 4) - len(self.parent)
            self.base = np.pad(self.base, (0, more))
            self.parent = np.pad(self.parent, (0, more), constant_values=-1)

    def _room_for(self, family: np.ndarray) -> np.ndarray:
        """Free places for the bytes of one family."""
        while True:
            self._grow(self.free_from + 512)
            places = np.arange(self.free_from, self.free_from + 256)[:, None] + family
            fits = (self.parent[places] < 0).all(axis=1)
            if fits.any():
                return places[fits.argmax()]
            self.free_from += 256

    def follow(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the text where a phrase starts, and the state behind its last word.

        The text ends with as many zeros as a phrase has words; no phrase holds 0.
        """
        number = np.zeros(max(int(text.max(initial=0)), int(self.words[-1])) + 1, np.int32)
        number[self.words] = np.arange(1, len(self.words) + 1)
        number = number[text]
        at = np.flatnonzero(number)
        state = np.zeros(len(at), np.int32)
        for depth in range(self.size):
            for shift in self.shifts:
                place = self.base[state] + ((number[at + depth] >> shift) & 255)
                held = self.parent[place] == state
                at, state = at[held], place[held]
        return at, state
