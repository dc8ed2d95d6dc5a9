"""Removal of passages that stand more than once, in one document or in several.

A passage is a window of 35 words. Comparing all windows of a corpus would shuffle one row
for each word, so windows are grouped by the anchors of ``recompression``: equal windows have
the same anchor. Sorted by anchor and by a hash of all words of a group's windows,

* groups with equal words are repeats of each other as a whole,
* groups whose anchor stands nowhere else hold no repeat, and
* the rest, where repeats begin or end, are compared window by window, one group for each
  distinct wording.

Rows are range-partitioned with their document and place as last keys, so an anchor with very
many occurrences spans several tasks. Groups at a partition's edge always go to the second
comparison, whose own edges are settled from one row per run.

Rows without an id are neither compared nor changed. Rows that share an id are documents of
their own. A null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.recompression import BASES, Hashes, Words, anchors
from caselens.llm.tables import staged, text_key

WIDTH = 35
CHUNK_WORDS = 400_000
PLACE = ["doc_id", "text_key", "start"]
REPEATED, UNSURE, EDGE = 0, 1, 2


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _signed(names: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(names, np.uint64).view(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[list[bytes]], list]]:
    """Ids, words and other columns of documents, about CHUNK_WORDS words at a time."""
    keys, texts, others, size = [], [], [], 0
    for batch in batches:
        rest = [batch.column(i).to_pylist() for i in range(3, batch.num_columns)]
        for n, (doc_id, key, text) in enumerate(zip(*(batch.column(i) for i in range(3)))):
            words = (text.as_py() or b"").split()
            keys.append((doc_id.as_py(), key.as_py()))
            texts.append(words)
            others.append([column[n] for column in rest])
            size += len(words)
            if size >= CHUNK_WORDS:
                yield keys, texts, others
                keys, texts, others, size = [], [], [], 0
    if keys:
        yield keys, texts, others


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                       F.col("text").cast("binary").alias("text"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, texts, _ in _chunks(batches):
        words = Words(texts)
        first, count, name = anchors(words, WIDTH)
        doc = words.document_of(first)
        ids = np.array(keys, np.int64)
        yield _batch(name=_signed(name), content=_signed(Hashes(words.ids).between(first, first + count + WIDTH - 1)),
                     doc_id=ids[doc, 0], text_key=ids[doc, 1], start=(first - words.starts[doc]).astype(np.int32),
                     count=count.astype(np.int32))


class _Neighbours:
    """Tells for each of a partition's sorted rows whether the one before and the one after have the same
    first ``keys`` columns. The last row of a batch waits for the next batch, so memory
    does not grow with the partition. ``edge`` is the answer beyond the partition's ends."""

    def __init__(self, keys: int, edge: bool):
        self.keys, self.edge = keys, edge
        self.waiting, self.before = None, np.array([edge])

    def add(self, columns: list[np.ndarray], last: bool = False) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Rows whose neighbours are known by now, and the two answers for each."""
        if self.waiting is not None:
            columns = [np.append(w, c) for w, c in zip(self.waiting, columns)]
        same = np.all([k[1:] == k[:-1] for k in columns[:self.keys]], axis=0)
        before, after = np.append(self.before, same), np.append(same, self.edge)
        known = len(columns[0]) if last else max(len(columns[0]) - 1, 0)
        self.waiting, self.before = [c[known:] for c in columns], before[known:known + 1]
        return [c[:known] for c in columns], before[:known], after[:known]


def _sorted_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], bool]]:
    """Columns of each batch, and at the end once more without rows, marked as the last."""
    columns = None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        yield columns, False
    if columns is not None:
        yield [c[:0] for c in columns], True


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups, wordings = _Neighbours(2, edge=False), _Neighbours(1, edge=True)

    def marked(kind: int, columns: list[np.ndarray], rows: np.ndarray) -> pa.RecordBatch:
        doc, key, start, count = (c[rows] for c in columns[2:])
        return _batch(kind=np.full(len(doc), kind, np.int32), doc_id=doc, text_key=key, start=start, count=count)

    for columns, last in _sorted_columns(batches):
        columns, before, after = groups.add(columns, last)
        yield marked(REPEATED, columns, before | after)
        # One group of each wording; those whose anchor has no other wording are settled.
        columns, before, after = wordings.add([c[~before] for c in columns], last)
        yield marked(UNSURE, columns, before | after)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, texts, others in _chunks(batches):
        words = Words(texts)
        ids = np.array(keys, np.int64)
        doc = np.repeat(np.arange(len(texts)), [len(o[0]) for o in others])
        begin = np.array([g["start"] for o in others for g in o[0]], np.int64) + words.starts[doc]
        count = np.array([g["count"] for o in others for g in o[0]], np.int64)
        first = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        doc = np.repeat(doc, count)
        h1, h2 = (_signed(Hashes(words.ids, base).between(first, first + WIDTH)) for base in BASES)
        yield _batch(h1=h1, h2=h2, doc_id=ids[doc, 0], text_key=ids[doc, 1],
                     start=(first - words.starts[doc]).astype(np.int32))


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    windows, first = _Neighbours(2, edge=False), None

    def marked(kind: int, columns: list[np.ndarray], rows: np.ndarray | slice) -> pa.RecordBatch:
        h1, h2, doc, key, start = (c[rows] for c in columns)
        return _batch(kind=np.full(len(doc), kind, np.int32), h1=h1, h2=h2, doc_id=doc, text_key=key, start=start)

    for columns, last in _sorted_columns(batches):
        columns, before, after = windows.add(columns, last)
        yield marked(REPEATED, columns, before | after)
        if first is None and len(before):
            first = columns[0][0], columns[1][0]
            yield marked(EDGE, columns, slice(1))
        if last and len(before) and (columns[0][-1], columns[1][-1]) != first:
            yield marked(EDGE, columns, slice(-1, None))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, count): in each row so many windows from word ``start`` on
    stand somewhere else too."""
    texts = _texts(docs.filter(F.col("doc_id").isNotNull()))
    groups = texts.mapInArrow(_groups, "name long, content long, doc_id long, text_key long, start int, count int")
    order = ["name", "content", *PLACE]
    found = staged(groups.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compare_groups, "kind int, doc_id long, text_key long, start int, count int"), "passage-groups")
    unsure = found.filter(F.col("kind") == UNSURE).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "count")).alias("groups"))
    windows = texts.join(unsure, ["doc_id", "text_key"]).mapInArrow(
        _windows, "h1 long, h2 long, doc_id long, text_key long, start int")
    order = ["h1", "h2", *PLACE]
    compared = staged(windows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compare_windows, "kind int, h1 long, h2 long, doc_id long, text_key long, start int"), "passage-windows")
    edges = compared.filter(F.col("kind") == EDGE)
    shared = edges.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("h1", "h2")
    single = compared.filter(F.col("kind") == REPEATED).union(edges.join(shared, ["h1", "h2"]).select(compared.columns))
    return found.filter(F.col("kind") == REPEATED).select(*PLACE, "count").union(single.select(*PLACE, F.lit(1)))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, texts = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or b"").split()
            n_words.append(len(words))
            if spans.is_valid:
                start, count = (spans.values.field(f).to_numpy() for f in ("start", "count"))
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, start, 1)
                np.add.at(covered, start + count + WIDTH - 1, -1)
                words = [w for w, c in zip(words, np.cumsum(covered)) if not c]
            n_removed.append(n_words[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
             pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "text"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the words that a repeated passage covers: doc_id, n_words
    before, n_removed, kept_sha256 and the words left, joined by one space."""
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text")).agg(
        F.collect_list(F.struct("start", "count")).alias("spans"))
    rows = _texts(docs)
    joined = rows.join(spans, (rows.doc_id == spans.of_doc) & (rows.text_key == spans.of_text), "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string")
