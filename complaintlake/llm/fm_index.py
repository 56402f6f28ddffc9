"""Words one error away from given words, found with FM-indexes over a delimited vocabulary.

A word cut into two halves keeps one of them whole when a single character is inserted, deleted or
replaced. Each search matches that half exactly and then goes on across the other one, where it may take
one error. One index reads words from their ends and one from their starts, so that either half can come
first. All states of all searches advance together as arrays of suffix-rank intervals.
"""

from __future__ import annotations

import numpy as np

# Codes: delimiters come before all letters. Nothing stands before the first delimiter, which has a code too.
DELIMITER, NOTHING, FIRST_LETTER = 0, 1, 2
PATTERNS_AT_ONCE = 4096


def _points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


def _ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: the group of each member, and its number in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


class VocabularyIndex:
    """An FM-index over distinct words, parted by a delimiter; searches read words from end to start."""

    def __init__(self, words: list[str]):
        self.order = sorted(range(len(words)), key=words.__getitem__)  # delimiters then rank like the words behind them
        ordered = [words[i] for i in self.order]
        lengths = np.array([len(w) for w in ordered])
        starts = np.cumsum(lengths + 1) - lengths  # one delimiter before each word and one after the last
        text = np.zeros(lengths.sum() + len(words) + 1, np.int64)
        group, at = _ragged(lengths)
        self.letters, codes = np.unique(_points(ordered), return_inverse=True)
        text[starts[group] + at] = codes + FIRST_LETTER
        suffixes = self._suffix_array(text)
        self.size = len(text)
        self.before = np.where(suffixes == 0, NOTHING, text[suffixes - 1])
        # For each letter and 64 rows: the rows that the letter stands before, as bits, and how many come earlier.
        by_letter = np.argsort(self.before, kind="stable")
        self.blocks = self.size // 64 + 1
        block = self.before[by_letter] * self.blocks + by_letter // 64
        first = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        self.bits = np.zeros((len(self.letters) + FIRST_LETTER + 1) * self.blocks, np.uint64)
        self.bits[block[first]] = np.bitwise_or.reduceat(np.uint64(1) << (by_letter % 64).astype(np.uint64), first)
        counts = np.bincount(block, minlength=len(self.bits))
        self.earlier = (np.cumsum(counts) - counts).astype(np.int32)

    @staticmethod
    def _suffix_array(text: np.ndarray) -> np.ndarray:
        """Suffix order by prefix doubling; equal delimiters rank by their position."""
        n, bars = len(text), np.flatnonzero(text == DELIMITER)
        rank = text + len(bars)
        rank[bars] = np.arange(len(bars))
        width = 1
        while True:
            after = np.zeros(n, np.int64)
            after[:-width] = rank[width:] + 1
            key = rank * (max(n, int(rank.max())) + 2) + after
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
            rank = np.empty(n, np.int64)
            rank[order] = fresh
            if fresh[-1] == n - 1:
                return order
            width *= 2

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank intervals of suffixes that have ``letter`` before those in ``low`` to ``high``."""
        return self._rank(letter, low), self._rank(letter, high)

    def _rank(self, letter: np.ndarray, row: np.ndarray) -> np.ndarray:
        block = letter * self.blocks + (row >> 6)
        below = (np.uint64(1) << (row & 63).astype(np.uint64)) - np.uint64(1)
        return self.earlier[block] + np.bitwise_count(self.bits[block] & below).astype(np.int64)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters stand before the suffixes of each interval: interval numbers, and letters."""
        most, codes = len(self.letters), len(self.letters) + FIRST_LETTER
        width = high - low
        group, at = _ragged(np.minimum(width, most))
        # Wide intervals may hold any letter; in narrow ones each suffix is looked up.
        letter = np.where(width[group] > most, at + FIRST_LETTER, self.before[np.minimum(low[group] + at, self.size - 1)])
        pairs = np.unique((group * codes + letter)[letter >= FIRST_LETTER])
        return pairs // codes, pairs % codes

    def one_error(self, patterns: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (pattern, word) one error apart, whose last ``exact`` characters are the same."""
        lengths = np.array([len(p) for p in patterns])
        ends = np.cumsum(lengths)
        points = _points(patterns)
        codes = np.searchsorted(self.letters, points)
        known = self.letters[np.minimum(codes, len(self.letters) - 1)] == points
        codes = np.where(known, codes + FIRST_LETTER, len(self.letters) + FIRST_LETTER)  # a letter of no word matches nothing
        letter_at = lambda of, left: codes[np.maximum(ends[of] - lengths[of] + left - 1, 0)]

        of, left = np.arange(len(patterns)), lengths.copy()
        # All suffixes that begin with a delimiter: they come first.
        low, high = np.zeros(len(of), np.int64), np.full(len(of), len(self.order) + 1)
        for done in range(int(exact.max(initial=0))):
            going = exact[of] > done
            a, b = self.step(letter_at(of, left), low, high)
            low, high, left = np.where(going, a, low), np.where(going, b, high), left - going
            kept = low < high
            of, left, low, high = of[kept], left[kept], low[kept], high[kept]

        erred, found = [np.zeros(0, np.int64)] * 4, []
        while len(of) or len(erred[0]):
            # One error at this place: another letter, a further letter, or one letter less. Of errors that
            # give the same word within a run of one letter, only the last is taken.
            state, letter = self.next_letters(low, high)
            more_low, more_high = self.step(letter, low[state], high[state])
            new = (left[state] == 0) | (letter != letter_at(of[state], left[state]))
            changed = new & (left[state] > 0)
            fewer = (left > 0) & ((left == 1) | (letter_at(of, left) != letter_at(of, left - 1)))
            pool = [
                erred,
                [of[state[new]], left[state[new]], more_low[new], more_high[new]],
                [of[state[changed]], left[state[changed]] - 1, more_low[changed], more_high[changed]],
                [of[fewer], left[fewer] - 1, low[fewer], high[fewer]],
            ]
            erred = [np.concatenate(column) for column in zip(*pool)]
            whole = erred[1] == 0
            word, end = self.step(np.full(whole.sum(), DELIMITER), erred[2][whole], erred[3][whole])
            found.append((erred[0][whole][word < end], word[word < end]))
            erred = [column[~whole] for column in erred]
            erred[2], erred[3] = self.step(letter_at(erred[0], erred[1]), erred[2], erred[3])
            erred = [column[erred[2] < erred[3]] for column in (erred[0], erred[1] - 1, erred[2], erred[3])]
            # Without an error so far.
            low, high = self.step(letter_at(of, left), low, high)
            kept = (left > 0) & (low < high)
            of, left, low, high = of[kept], left[kept] - 1, low[kept], high[kept]
        pattern, rank = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return pattern, np.array(self.order, np.int64)[rank]


def near_pairs(words: list[str], sides: tuple[str, ...] = ("front", "back")) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (both ways round, once each) of numbers of distinct non-empty ``words`` one error apart.

    With only one of ``sides``, pairs that agree in the half there; a pair's half is that of its shorter word.
    """
    if not words:
        return (np.zeros(0, np.int64),) * 2
    shorter = np.array([len(w) - 1 for w in words])
    both = []
    for side in sides:
        read = [w[::-1] for w in words] if side == "front" else words
        exact = shorter // 2 if side == "front" else shorter - shorter // 2
        index = VocabularyIndex(read)
        for at in range(0, len(words), PATTERNS_AT_ONCE):
            part = np.array(index.order[at : at + PATTERNS_AT_ONCE])  # neighbours in order share most of their intervals
            pattern, word = index.one_error([read[i] for i in part], exact[part])
            both.append(part[pattern] * len(words) + word)
    pairs = np.unique(np.concatenate(both))
    return pairs // len(words), pairs % len(words)
