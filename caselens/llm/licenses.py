"""License notices in texts, exact phrases and slightly altered notices alike.

A notice that stands in a text with at most ``k`` edits, cut into ``k + 1`` pieces, has at
least one piece left whole. One automaton finds all pieces of all notices in a single walk
over the text; only around those seeds is the whole notice matched with a bounded number of
errors, which confirms it and gives its span. Texts are compared as lower-case words joined
by one space, so layout and punctuation don't count.

A null text has no words. Every row gets a result of its own, so ids may be null or repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand in a row, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices found with errors, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 12
#: Lower-cases ASCII letters and turns all other ASCII but digits into spaces.
WORD_BYTES = bytes(b if b > 127 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else b + 32 if 65 <= b <= 90 else 32
                   for b in range(256))
RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, notices string")


@dataclass(frozen=True)
class Notice:
    """A notice found in a text: words ``first`` to ``last`` and its number of edits."""

    label: str
    first: int
    last: int
    errors: int
    score: float


def seeds(notice: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces that make up the notice, with their offsets."""
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _searcher():
    import ahocorasick
    import regex

    pieces: dict[str, list[tuple[int, int]]] = {}
    notices = []
    for i, (notice, label) in enumerate(NOTICES.items()):
        errors = len(notice) // CHARS_PER_ERROR
        notices.append((notice, label, errors, regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")))
        for at, piece in seeds(notice, errors):
            pieces.setdefault(piece, []).append((i, at))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton, notices


def matches_between(pattern, text: str, start: int, stop: int, shortest: int) -> list:
    """Matches that don't overlap. A search gives the best match, not the first, so the text on
    both sides of it is searched again."""
    found, parts = [], [(start, stop)]
    while parts:
        a, b = parts.pop()
        if b - a >= shortest and (m := pattern.search(text, a, b)):
            found.append(m)
            parts += (a, m.start()), (m.end(), b)
    return found


def find_notices(text: str) -> list[Notice]:
    """Notices in a text of lower-case words joined by single spaces."""
    automaton, notices = _searcher()
    windows: dict[int, list[list[int]]] = {}
    for end, (length, places) in automaton.iter(text):
        for i, at in places:
            notice, _, errors, _ = notices[i]
            start = end - length + 1 - at - errors
            stop = start + len(notice) + 2 * errors
            near = windows.setdefault(i, [])
            if near and start <= near[-1][1]:
                near[-1][:] = min(near[-1][0], start), max(near[-1][1], stop)
            else:
                near.append([start, stop])
    matches = []
    for i, near in windows.items():
        notice, label, errors, pattern = notices[i]
        for start, stop in near:
            for m in matches_between(pattern, text, max(start, 0), min(stop, len(text)), len(notice) - errors):
                matches.append((m.start() + (text[m.start():m.start() + 1] == " "), label, len(notice), m))
    found, word, counted = [], 0, 0
    for start, label, length, m in sorted(matches, key=lambda x: x[:2]):
        word, counted = word + text.count(" ", counted, start), start
        edits = sum(m.fuzzy_counts)
        found.append(Notice(label, word, word + m.group().strip().count(" "), edits, 1 - edits / length))
    return found


def phrase_places(joined: bytes) -> list[tuple[int, str]]:
    """(word number, label) of each phrase in words that are joined, and enclosed, by spaces."""
    places = []
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        at, word, counted = joined.find(sought), 0, 0
        while at >= 0:
            word, counted = word + joined.count(b" ", counted, at), at
            places.append((word, label))
            at = joined.find(sought, at + 1)
    return places


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    join = lambda labels: ",".join(sorted(set(labels)))
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            words = (text.as_py() or b"").translate(WORD_BYTES).split(None)
            joined = b" ".join(words)
            base = phrase_places(b" " + joined + b" ")
            notices = find_notices(joined.decode())
            starts = [p for p, _ in base]
            labels = [label for _, label in base]
            rows.append((len(words), len(base), min(starts, default=None), max(starts, default=None), join(labels),
                         join(labels + [n.label for n in notices]),
                         1.0 if base else max((n.score for n in notices), default=0.0),
                         ",".join(f"{n.label}:{n.first}:{n.last + 1}:{n.errors}" for n in notices)))
        columns = list(zip(*rows)) or [()] * 8
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                                         [x.split()[0] for x in RESULT.split(", ")])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row: n_words, the phrases' places (n_base, first_word, last_word, base_labels),
    labels with those of altered notices, the best match's score, and the notices found as
    label:first word:end:edits."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_scan, RESULT)
