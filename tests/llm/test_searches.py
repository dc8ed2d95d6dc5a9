"""Ranked search, vector search and periodic runs against plain versions of themselves."""

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from caselens.llm import periodic_runs, ranked_search, vector_search


def loops_of(words, least):
    """(start, length, period) of all runs, by looking at every period and place."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(3 * q, least) and i > start:
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_runs_of_every_period_are_found(spark):
    r = random.Random(3)
    texts = []
    for _ in range(400):
        words = [r.choice("abc"[:r.choice((1, 2, 3))]) for _ in range(r.randint(0, 90))]
        if len(words) > 9:
            period, start = r.randint(1, len(words) // 3), r.randrange(len(words))
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        texts.append("\t \n".join(words))
    texts += [" ".join(f"{r.choice('ab')} {r.choice('ab')} " * r.randint(9, 30) for _ in range(4)) for _ in range(40)]
    texts += [None, "", " \x0b ", "one", "x y " * 40, "loop " * 30_000]
    rows = [*enumerate(texts), (None, "a " * 24), (0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_runs", F.lit("x"))
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {x.doc_id: x for x in found}
    assert by_id[len(texts) - 1][1:6] == (1, 0, 30_000, 1, 30_000_000)
    assert by_id[None].n_runs == 1
    several = 0
    for i, text in list(enumerate(texts))[:-1]:
        words = (text or "").encode().split()
        runs = loops_of(words, 24)
        several += len(runs) > 1
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        row = by_id[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
    assert several > 5
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def nearest(rows, every, k):
    """Every pair of vectors compared."""
    kept = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = max(kept.get(i, []), [math.floor(256 * x) for x in v])
    return {(i, n + 1, j, -s) for i, v in kept.items() if i % every == 0 for n, (s, j) in enumerate(
        sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in kept.items() if j != i)[:k])}


@pytest.mark.parametrize("size", [1.0, 3000.0])
def test_nearest_vectors_are_those_of_all_pairs(spark, monkeypatch, size):
    """Invented vectors: a third are copies of one, some are close to it, some score alike."""
    monkeypatch.setattr(vector_search, "SHARES", 5)
    r = np.random.default_rng(5)
    hot = r.normal(size=7)
    rows = [(i, [float(x) * size for x in (hot if i % 3 == 0 else hot + r.normal(size=7) / 20 if i % 3 == 1
                                             else np.round(r.normal(size=7)))]) for i in range(700)]
    rows += [(700, None), (710, [1.0, None]), (720, [math.nan]), (730, [math.inf]), (740, []), (750, [size]),
             (760, [size] * 9), (None, [1.0]), (10, rows[10][1]), (20, [5.0 * size] * 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("share", F.lit("x"))
    found = vector_search.nearest_vectors(vectors, every=10, k=5).collect()
    assert {tuple(x) for x in found} == nearest(rows, 10, 5) and len(found) == len(set(found))
    few = vector_search.nearest_vectors(vectors.filter("vec_id IN (10, 11, 20)"), every=10, k=5)
    assert few.count() == 4
    assert vector_search.nearest_vectors(vectors.limit(0), every=10, k=5).count() == 0


def ranking(docs, queries, k):
    """Every document scored for every query."""
    lower = {n: n + 32 for n in range(65, 91)}
    words = lambda text: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    held = [(i, Counter(words(t))) for i, t in docs if i is not None]
    held = [(i, c, c.total()) for i, c in held if c]
    n_docs, n_words = len(held), sum(n for _, _, n in held)
    holders = Counter(w for _, c, _ in held for w in c)
    texts = {}
    for i, t in queries:
        texts.setdefault(i, set()).add(t or "")
    out = []
    for item, some in texts.items():
        asked = Counter(words("\n".join(some)))
        scores = []
        for i, c, n in held:
            length = 100 - 25 + 25 * n * n_docs // n_words
            scores.append((-sum(m * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                                * (10**9 * c[w] // (1000 * c[w] + 12 * length)) for w, m in asked.items() if w in c), i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("segment", [200, 1 << 21])
def test_best_documents_are_those_of_scoring_all(spark, monkeypatch, segment):
    """Words drawn so that some are in nearly every text and some in one."""
    monkeypatch.setattr(ranked_search, "SEGMENT", segment)
    r = random.Random(9)
    text = lambda n: " ".join(f"W{int(r.paretovariate(0.6)) % 300}" for _ in range(n))
    docs = [(i, text(r.randint(1, 60))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, "..."), (603, "W1 " * 20_000), (604, docs[7][1]), (7, docs[7][1]),
             (605, "Été w1"), (None, "W2")]
    queries = [*((i, text(n)) for i, n in enumerate((1, 2, 5, 9, 30, 80))), (10, None), (11, "never_met"), (12, "w1 w1, W1"),
               (13, "Été"), (14, "été"), (0, "w5"), (None, "w9 w8"), (2, "w5")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"score": F.lit(1), "words": F.lit(2)})
    asked = spark.createDataFrame(queries, "item_id long, text string").withColumn("rank", F.lit(0))
    found = sorted(map(tuple, ranked_search.best_documents(frame, asked, 20).collect()), key=str)
    assert found == ranking(docs, queries, 20)
    assert ranked_search.best_documents(frame.limit(0), asked).count() == 0
    assert ranked_search.best_documents(frame, asked.limit(0)).count() == 0


def test_a_long_list_is_not_read_to_its_end():
    """One word decides, the other is everywhere: a few places are enough."""
    n = 20_000
    doc, word = np.concatenate([np.arange(n), np.arange(30)]), np.repeat([0, 1], [n, 30])
    impact = np.concatenate([np.arange(n, 0, -1), np.full(30, 10 * n)])
    segment = ranked_search.Segment(np.arange(n), doc, word, impact, 2)
    reads = []
    segment.doc = type("Watched", (np.ndarray,), {"__getitem__": lambda self, key: (
        reads.append(key), np.ndarray.__getitem__(self, key))[1]})((len(doc),), segment.doc.dtype, segment.doc.copy())
    docs, scores = segment.search(np.array([0, 1]), np.array([1, 1]), 20, 0)
    assert sorted(docs[scores >= np.sort(scores)[-20]]) == list(range(20))
    assert max(key.stop for key in reads if key.start < n) < 200
