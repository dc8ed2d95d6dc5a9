"""Passages that repeat one phrase over and over, such as stuck generators or copied menus.

A run is a stretch of words that agree with the words ``period`` places on, as long as it can
be. To find all runs of a period, it is enough to look at word 0, ``period``, 2 x ``period``
and so on: a run of three periods covers two such neighbours. From there the run reaches as far
as the texts after both places agree. That length comes from suffixes sorted once: only places
of a difference cover are sorted, since from any two places some short step leads to two such
places at once.

Words are separated by ASCII white space. A null or empty text has no words and no runs. Rows
are judged one by one, so repeated rows, repeated ids and null ids each give a row of their own.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Every difference of two numbers modulo 13 is one between two members of the cover.
MODULUS, COVER = 13, (0, 1, 3, 9)
MIN_WORDS, MIN_REPEATS = 24, 3
#: Words examined at once; a longer text is examined by itself.
SEGMENT_WORDS = 1 << 18

RUNS = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, "
        "collapsed_sha256 string, n_words long, n_collapsed long")


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


class Extensions:
    """For any two places of a word sequence, how many words from there on agree. The last
    number of the sequence must differ from all others."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        top = int(words.max(initial=0)) + 1
        self.words = np.concatenate([words, np.arange(top, top + MODULUS)]).astype(np.int64)
        self.places = np.concatenate([np.arange(r, n, MODULUS) for r in COVER])
        self.sample = np.zeros(n + MODULUS, np.int64)
        self.sample[self.places] = np.arange(len(self.places))
        steps = np.array([[next(s for s in range(MODULUS) if (i + s) % MODULUS in COVER and (j + s) % MODULUS in COVER)
                           for j in range(MODULUS)] for i in range(MODULUS)])
        self.steps = steps
        self._sort()

    def _sort(self) -> None:
        """Order the sampled suffixes by rounds that double the words compared, and note how
        far each agrees with the one before it."""
        size = len(self.places)
        rank = np.zeros(size, np.int64)
        base = int(self.words.max(initial=0)) + 1
        together = max(1, (62 - size.bit_length()) // base.bit_length())    # words per 64-bit key
        for k in range(0, MODULUS, together):
            for word in range(k, min(k + together, MODULUS)):
                rank = rank * base + self.words[self.places + word]
            rank = _ranks(rank)
        levels, at = [rank], 1
        while size and int(rank.max()) < size - 1:
            later = rank[np.minimum(np.arange(size) + at, size - 1)]
            rank = _ranks(rank * size + later)
            levels.append(rank)
            at *= 2
        self.rank = rank
        order = np.argsort(rank)
        a, b = order[:-1].copy(), order[1:].copy()
        agree = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = np.flatnonzero(levels[level][a] == levels[level][b])
            agree[same] += MODULUS << level
            a[same] += 1 << level
            b[same] += 1 << level
        agree += self._step(self.places[a], self.places[b], np.full(len(a), MODULUS))
        self.least = [agree]
        while 2 << len(self.least) - 1 <= len(agree):
            half, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _step(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Words that agree from ``i`` and ``j`` on, up to ``limit``, word by word."""
        agree, open_ = np.zeros(len(i), np.int64), np.arange(len(i))
        for k in range(MODULUS):
            open_ = open_[(k < limit[open_]) & (self.words[i[open_] + k] == self.words[j[open_] + k])]
            agree[open_] += 1
        return agree

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of words that agree from each ``i`` and ``j`` on; never equal places."""
        step = self.steps[i % MODULUS, j % MODULUS]
        agree = self._step(i, j, step)
        on = np.flatnonzero(agree == step)
        r, s = (self.rank[self.sample[place[on] + step[on]]] for place in (i, j))
        low, high = np.minimum(r, s), np.maximum(r, s)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            of = np.flatnonzero(level == k)
            agree[on[of]] += np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << int(k))])
        return agree


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> np.ndarray:
    """(start, end, period) of every run of at least three periods and ``min_words`` words, in
    order of start and period. ``longest``: no run is longer than that. The last number of
    ``words`` must be unique."""
    places, periods = [], []
    for q in range(1, longest // MIN_REPEATS + 1):
        same = np.flatnonzero(words[:-q:q] == words[q::q]) * q
        places.append(same)
        periods.append(np.full(len(same), q))
    if not places or not sum(map(len, places)):
        return np.zeros((0, 3), np.int64)
    at, q = np.concatenate(places), np.concatenate(periods)
    ahead = Extensions(words)(at, at + q)
    # The first such place in a run has less than one period before it.
    far = ahead > np.maximum(MIN_REPEATS * q, min_words) - 2 * q
    at, q, end = at[far], q[far], (at + q + ahead)[far]
    first = np.append(True, (q[1:] != q[:-1]) | (end[1:] != end[:-1]))[:len(at)]
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for place, period, stop in zip(at[first].tolist(), q[first].tolist(), end[first].tolist()):
        if any(start <= place and period % known == 0 for start, known in runs[stop]):
            continue    # the same run, counted in several of its periods
        before = max(place - period, 0)
        differ = np.flatnonzero(words[before:place] != words[before + period:place + period])
        start = before + int(differ[-1]) + 1 if len(differ) else before
        if stop - start >= max(MIN_REPEATS * period, min_words):
            runs[stop].append((start, period))
    found = sorted((start, period, stop) for stop, some in runs.items() for start, period in some)
    return np.array([(start, stop, period) for start, period, stop in found], np.int64).reshape(-1, 3)


def _describe(words: list[bytes], runs: np.ndarray) -> tuple:
    """A text's row without its id: its most repetitive run and what is left without repeats."""
    best, listed, kept = (None,) * 4, b"", words
    if len(runs):
        start, end, period = runs.T
        length = end - start
        lead = np.lexsort((period, start, -(length % period / period), -(length // period)))[0]
        best = tuple(int(x[lead]) for x in (start, length, period, 1000 * length // period))
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in zip(start, length, period)).encode()
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, end, -1)
        kept = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
    return (len(runs), *best, hashlib.sha256(listed).hexdigest(), hashlib.sha256(b" ".join(kept)).hexdigest(),
            len(words), len(kept))


def _segment(texts: list[list[bytes]], min_words: int) -> Iterator[tuple]:
    """Rows for some texts, examined as one sequence with a unique number after each."""
    number: dict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    coded = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in texts]
    ends = np.arange(len(texts)) + len(number)
    sequence = np.concatenate([part for words, end in zip(coded, ends) for part in (words, [end])]).astype(np.int64)
    runs = find_runs(sequence, max(map(len, texts)), min_words)
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    cuts = np.searchsorted(runs[:, 0], starts)
    for words, start, a, b in zip(texts, starts, cuts, cuts[1:]):
        yield _describe(words, runs[a:b] - [start, start, 0])


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: number of runs, the one with most repeats (start, length and period in
    words, exponent_milli: 1000 x length / period), digests of all runs and of the text with
    each run cut to its first period, and its words before and after."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, waiting, held = [], [], 0
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").split()
                if waiting and held + len(words) > SEGMENT_WORDS:
                    found += _segment(waiting, min_words)
                    waiting, held = [], 0
                waiting.append(words)
                held += len(words)
            if waiting:
                found += _segment(waiting, min_words)
            columns = list(zip(*found)) or [()] * 9
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                [field.split()[0] for field in RUNS.split(", ")])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(rows, RUNS)
