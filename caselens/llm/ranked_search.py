"""Best documents for each of many word queries, without scoring all that share a word.

Documents are first reduced to the query words they hold. Each task then takes its share in
segments of limited size. A segment lists, for each word, its documents from highest to lowest
impact. A query reads the lists of its words from the top in step. Every document met is scored
at once by direct access to all lists, which also tells its place in each of them. The best
position of a list is the end of its unbroken stretch of places seen. No unseen document can score
more than the sum of the impacts there, so reading stops when that sum is below the lowest score
still wanted. Scores found in one segment carry over to the next.

A word counts by how rare it is, and its impact grows with its share of the document. All scores
are whole numbers. Words are runs of letters and digits, with A-Z in lower case; all characters
beyond ASCII count as letters.

A null text has no words. Documents without an id take no part; each row counts as a document,
also repeated ones. Queries that share an id are searched as one text. A query without any word
that a document holds has no results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.tables import staged

#: Query texts are sent to all tasks in portions of about so many bytes.
QUERY_BYTES = 32 << 20
#: Word places (a word in a document) per segment.
SEGMENT = 1 << 21
#: Places read from each list before bounds are looked at again; doubles each time.
FIRST_READ = 32

LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
BYTES = bytes(b if b >= 128 or b in LETTERS else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
FOUND = "query int, doc_id long, score long"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(BYTES).split()


def query_words(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """Per document with words: how many, and which of ``words`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(words)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, held = [], []
            for text in batch.column("text").cast(pa.binary()):
                found = words_of(text.as_py())
                sizes.append(len(found))
                counts = Counter(map(number, found))
                counts.pop(None, None)
                held.append(counts)
            keep = np.flatnonzero(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(keep)), pa.array([sizes[i] for i in keep], pa.int64()),
                 pa.array([list(held[i]) for i in keep], pa.list_(pa.int32())),
                 pa.array([list(held[i].values()) for i in keep], pa.list_(pa.int32()))],
                ["doc_id", "n_words", "words", "times"])

    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_words long, words array<int>, times array<int>")


def holders(held: DataFrame, n_words: int) -> np.ndarray:
    """Number of documents that hold each query word, counted per task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("words").flatten().to_numpy(zero_copy_only=False), minlength=n_words)
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int32)), pa.array(total[word])], ["word", "docs"])

    out = np.zeros(n_words, np.int64)
    for row in held.select("words").mapInArrow(count, "word int, docs long").groupBy("word").agg(F.sum("docs")).collect():
        out[row[0]] = row[1]
    return out


class Segment:
    """The impact lists of some documents, one per word."""

    def __init__(self, docs: np.ndarray, doc: np.ndarray, word: np.ndarray, impact: np.ndarray, n_words: int):
        self.docs = docs
        by_impact = np.lexsort((doc, -impact, word))
        self.doc, self.impact = doc[by_impact], impact[by_impact]
        self.starts = np.searchsorted(word[by_impact], np.arange(n_words + 1))
        # Direct access: the places of each word's list, in order of document.
        self.by_doc = np.lexsort((self.doc, word[by_impact]))
        self.doc_in_order = self.doc[self.by_doc]

    def search(self, words: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of all that can be among the best ``k`` of those with ``least``
        or more."""
        spans = [(int(self.starts[w]), int(self.starts[w + 1]), int(x)) for w, x in zip(words, weights)]
        spans = [s for s in spans if s[0] < s[1]]
        seen = [np.zeros(stop - start + 1, bool) for start, stop, _ in spans]    # the last place stays unseen
        best = [0] * len(spans)
        known = np.zeros(len(self.docs), bool)
        docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        read, size, kth = 0, FIRST_READ, least
        while spans:
            met = np.unique(np.concatenate([self.doc[start + read:min(start + read + size, stop)] for start, stop, _ in spans]))
            met = met[~known[met]]
            known[met] = True
            score = np.zeros(len(met), np.int64)
            for (start, stop, weight), places in zip(spans, seen):
                at = np.searchsorted(self.doc_in_order[start:stop], met)
                holds = np.flatnonzero(self.doc_in_order[np.minimum(start + at, stop - 1)] == met)
                place = self.by_doc[start + at[holds]]
                score[holds] += weight * self.impact[place]
                places[place - start] = True
            docs.append(met)
            scores.append(score)
            read, size = read + size, size * 2
            for i, places in enumerate(seen):
                best[i] += int(places[best[i]:].argmin())
            open_ = [i for i, (start, stop, _) in enumerate(spans) if best[i] < stop - start]
            # At most what the first unseen place of each list gives.
            bound = sum(spans[i][2] * int(self.impact[spans[i][0] + best[i]]) for i in open_)
            every = np.concatenate(scores)
            if len(every) >= k:
                kth = max(least, int(np.partition(every, -k)[-k]))
            if not open_ or bound < kth:
                break
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        keep = scores >= max(kth, 1)
        return docs[keep], scores[keep]


def _search_all(held: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], n_words: int, k: int,
                total_docs: int, total_words: int) -> DataFrame:
    shared = held.sparkSession.sparkContext.broadcast(queries)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(shared.value)

        def search(parts: list[tuple[np.ndarray, ...]]) -> None:
            ids, sizes, counts, word, times = (np.concatenate(c) for c in zip(*parts))
            doc = np.repeat(np.arange(len(ids)), counts)
            length = 75 + 25 * sizes * total_docs // total_words
            times = times.astype(np.int64)
            impact = 1_000_000_000 * times // (1000 * times + 12 * length[doc])
            segment = Segment(ids, doc, word, impact, n_words)
            for i, (words, weights) in enumerate(shared.value):
                old, old_scores = tops[i]
                found, scores = segment.search(words, weights, k, int(old_scores[-1]) if len(old) == k else 0)
                docs, scores = np.append(old, ids[found]), np.append(old_scores, scores)
                order = np.lexsort((docs, -scores))[:k]
                tops[i] = docs[order], scores[order]

        waiting, size = [], 0
        for batch in batches:
            words = batch.column("words")
            counts = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            waiting.append((batch.column("doc_id").to_numpy(), batch.column("n_words").to_numpy(), counts,
                            words.flatten().to_numpy(zero_copy_only=False),
                            batch.column("times").flatten().to_numpy(zero_copy_only=False)))
            size += int(counts.sum())
            if size >= SEGMENT:
                search(waiting)
                waiting, size = [], 0
        if size:
            search(waiting)
        for i, (docs, scores) in enumerate(tops):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), i, np.int32)), pa.array(docs),
                                              pa.array(scores)], ["query", "doc_id", "score"])

    return held.mapInArrow(best, FOUND)


def _portion(docs: DataFrame, queries: DataFrame, k: int, id_type: str) -> DataFrame:
    """Results for queries that are sent to all tasks."""
    spark = docs.sparkSession
    items = queries.collect()
    texts = [Counter(words_of((r.text or "").encode())) for r in items]
    words = sorted(set().union(*texts))
    number = {w: i for i, w in enumerate(words)}
    held = staged(query_words(docs, words), "query-words")
    total_docs, total_words = held.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(1))).first()
    weight = [math.floor(1000 * math.log((2 * total_docs + 2) / (2 * int(n) + 1))) for n in holders(held, len(words))]
    coded = [(np.array([number[w] for w in text], np.int64),
              np.array([times * weight[number[w]] for w, times in text.items()], np.int64)) for text in texts]
    found = _search_all(held, coded, len(words), k, total_docs, total_words)
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(items)], f"query int, item_id {id_type}")
    return best.join(names, "query").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each query best: item_id, rank from 1, doc_id and score,
    equal scores by smaller id."""
    items = staged(queries.groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")), "queries")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    portions = size // QUERY_BYTES + 1
    portion = F.pmod(F.xxhash64("item_id"), F.lit(portions))
    id_type = items.schema["item_id"].dataType.simpleString()
    results = [_portion(docs, items.filter(portion == i), k, id_type) for i in range(portions)]
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
