"""Names for stretches of words that equal stretches share, whatever surrounds them.

A sequence of word hashes is compressed in rounds. The first names each run of equal words by
the word and its length. Every later round puts each symbol into one of two halves of the
alphabet, by a bit of its name, and replaces each symbol of the left half followed by one of
the right half with a new symbol, named after both. Names are hashes of what they stand for,
so all tasks agree on them without talking to each other.

Whether a symbol stands somewhere depends only on a few words around it. Each symbol carries
that range. Two equal windows thus hold the same symbols wherever the range fits inside, and
the highest of them, the ``anchor``, is the same for both.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash

#: Rounds of pairing, and those whose symbols may serve as anchors, the highest first.
ROUNDS, ANCHOR_ROUNDS = 8, (8, 6, 4, 2)
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    x = a * np.uint64(0xBF58476D1CE4E5B9) + np.asarray(b, np.uint64) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """Word hashes of several documents in one array, each followed by a wall that no window
    crosses."""

    def __init__(self, documents: list[list[bytes]]):
        sizes = np.array([len(d) for d in documents], np.int64)
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.wall = np.zeros(int(sizes.sum()) + len(documents), bool)
        self.wall[self.starts + sizes] = True
        self.ids = np.zeros(len(self.wall), np.uint64)
        self.ids[~self.wall] = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(documents)), np.uint64,
                                           int(sizes.sum()))

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """For each position whether a window within one document starts there."""
        walls = np.append(0, np.cumsum(self.wall))
        inside = np.zeros(len(self.wall), bool)
        n = max(len(self.wall) - width + 1, 0)
        inside[:n] = walls[width:] == walls[:n]
        return inside


class Hashes:
    """Hashes of any stretch of an array, from running sums of a polynomial."""

    def __init__(self, ids: np.ndarray, base: int = BASES[0]):
        powers = lambda b: np.multiply.accumulate(np.append(np.uint64(1), np.full(len(ids), b, np.uint64)))
        self.sums = np.append(np.uint64(0), np.cumsum(ids * powers(base)[:-1], dtype=np.uint64))
        self.shift = powers(pow(base, -1, 1 << 64))

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.shift[start]


class Symbols:
    """Symbols in a row: names, the words (from ``low`` to ``high``) that each depends on,
    and walls."""

    def __init__(self, name: np.ndarray, low: np.ndarray, high: np.ndarray, wall: np.ndarray):
        self.name, self.low, self.high, self.wall = name, low, high, wall

    @classmethod
    def runs(cls, words: Words) -> Symbols:
        ids, wall = words.ids, words.wall
        new = np.append(True, (ids[1:] != ids[:-1]) | wall[1:] | wall[:-1])[:len(ids)]
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(ids)))
        name = np.where(length > 1, mix(ids[first], length), ids[first])
        return cls(name, first - 1, first + length + 1, wall[first])

    def paired(self, number: int) -> Symbols:
        right = (mix(self.name, number) & np.uint64(1)).astype(bool)
        opens, closes = ~right & ~self.wall, right & ~self.wall
        pair = np.zeros(len(self.name), bool)
        pair[:-1] = opens[:-1] & closes[1:]
        second = np.append(False, pair[:-1])[:len(pair)]
        after, before = np.append(self.high[1:], self.high[-1:]), np.append(self.low[:1], self.low[:-1])
        high = np.where(opens, after, self.high)
        low = np.where(closes & ~second, before, self.low)
        name = np.where(pair, mix(self.name, np.append(self.name[1:], np.uint64(0))[:len(pair)]), self.name)
        kept = ~second
        return Symbols(name[kept], low[kept], high[kept], self.wall[kept])


def anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``width`` words, grouped by the anchor they hold: each group's first window,
    its number of windows (all next to each other) and the anchor's name. A window without
    any anchor, such as one within a long run, is a group of its own named by its words."""
    starts = words.window_starts(width)
    levels = {}
    symbols = Symbols.runs(words)
    for number in range(1, ROUNDS + 1):
        symbols = symbols.paired(number)
        if number in ANCHOR_ROUNDS:
            levels[number] = symbols
    anchor = np.full(len(starts), -1, np.int64)
    names, offset = [], 0
    for number in sorted(levels):
        s = levels[number]
        first = np.maximum(s.high - width, np.append(-1, s.low[:-1])[:len(s.low)] + 1)
        first = np.maximum(first, 0)
        count = np.where(s.wall, 0, np.maximum(s.low - first + 1, 0))
        which = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + first[which]
        anchor[at] = which + offset
        names.append(s.name)
        offset += len(s.name)
    alone = starts & (anchor < 0)
    anchor[alone] = offset + np.flatnonzero(alone)
    whole = np.flatnonzero(starts)
    if not len(whole):
        return whole, whole, np.array([], np.uint64)
    own = anchor[whole]
    new = np.append(True, (own[1:] != own[:-1]) | (whole[1:] != whole[:-1] + 1))
    first = whole[new]
    count = np.diff(np.append(np.flatnonzero(new), len(whole)))
    own = own[new]
    by_words = Hashes(words.ids).between(first, first + width)
    known = np.concatenate(names)
    return first, count, np.where(own < offset, known[np.minimum(own, offset - 1)], by_words)
