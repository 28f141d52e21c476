"""An FM-index over one shard of coded words: find phrases by backward search.

Words are whole numbers above 0; a 0 ends a stretch, and no phrase reaches
across one.  The suffixes are sorted, the words before them are kept in a
wavelet tree, and each word of a phrase, last one first, narrows the range of
suffixes that start with what was read.  The positions of a few suffixes are
kept; others are found by stepping back to the next kept one.
"""

from __future__ import annotations

import numpy as np

# Positions and ranks take 20 bits each, so that three of them fit one sort key.
POSITION_BITS = 20
MOST_WORDS = 1 << POSITION_BITS
KEPT_EVERY = 8


def sort_suffixes(codes: np.ndarray, code_bits: int) -> np.ndarray:
    """Start of every suffix, in order; each one ends at its first 0, and equal ones go by position.

    The first words are packed into one number and sorted.  Suffixes still
    equal are then told apart by what follows, twice as many words each time.
    """
    count = len(codes)
    depth = max(1, (62 - POSITION_BITS) // code_bits)
    positions = np.arange(count)
    key, goes_on = np.zeros(count, np.int64), np.ones(count, bool)
    for i in range(depth):
        word = np.zeros(count, np.int64)
        word[:max(0, count - i)] = codes[i:]
        key = key << code_bits | np.where(goes_on, word, 0)
        goes_on &= word > 0
    key = np.sort(key << POSITION_BITS | positions)
    order, key = key & (MOST_WORDS - 1), key >> POSITION_BITS
    rank = np.empty(count, np.int64)
    places = positions  # places in the order that are not settled yet, and what they were sorted by
    while True:
        new = np.ones(len(places), bool)
        new[1:] = key[1:] != key[:-1]
        new |= ~goes_on[order[places]]
        group = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]
        rank[order[places]] = group
        tied = ~new
        tied[:-1] |= tied[1:]
        places = places[tied]
        if not len(places):
            return order
        here = order[places]
        key = np.sort((rank[here] << POSITION_BITS | rank[here + depth]) << POSITION_BITS | here)
        order[places] = key & (MOST_WORDS - 1)
        key >>= POSITION_BITS
        depth *= 2


class WaveletTree:
    """Counts of a number among the first entries of a sequence, in one step per bit.

    Level by level, entries are dealt by a bit, zeros first, and running
    counts of the ones are kept.
    """

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(values) - before[-1]))
            values = np.concatenate([values[~ones], values[ones]])

    def follow(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where ``place`` ends up among the fully dealt entries when it goes the way of ``value``."""
        for bit, before, zeros in self.levels:
            ones = before[place]
            place = np.where(value >> bit & 1, zeros + ones, place - ones)
        return place


class FMIndex:
    def __init__(self, codes: np.ndarray, most: int):
        """Index ``codes``, which must end with a 0 and hold no number above ``most``."""
        self.size = len(codes)
        bits = max(1, int(most).bit_length())
        order = sort_suffixes(codes, bits)
        self.before = codes[order - 1]          # the word before each suffix; before the first one stands the last 0
        self.tree = WaveletTree(self.before, bits)
        counts = np.bincount(codes, minlength=most + 1)
        # Suffixes that start with a smaller word, less the places that the tree puts before the word's first entry.
        every = np.arange(most + 1)
        self.shift = np.cumsum(counts) - counts - self.tree.follow(every, np.zeros(most + 1, np.int64))
        kept = (order % KEPT_EVERY == 0) | (self.before == 0)
        self.kept, self.kept_before = kept, np.cumsum(kept) - kept
        self.positions = order[kept]

    def step_back(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Of suffixes that start with ``word``, the place after those that follow on with one before ``place``."""
        return self.shift[word] + self.tree.follow(word, place)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first, last + 1) of the suffixes that start with each row of ``phrases``.

        Shorter phrases have zeros in front.
        """
        first, end = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        left = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[left, column]
            left, word = left[word > 0], word[word > 0]
            first[left] = self.step_back(word, first[left])
            end[left] = self.step_back(word, end[left])
            left = left[first[left] < end[left]]
        return first, np.maximum(first, end)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Positions of the suffixes at ``places``."""
        found, steps = np.empty(len(places), np.int64), 0
        left = np.arange(len(places))
        while len(left):
            kept = self.kept[places]
            found[left[kept]] = self.positions[self.kept_before[places[kept]]] + steps
            left, places = left[~kept], places[~kept]
            places = self.step_back(self.before[places], places)
            steps += 1
        return found
