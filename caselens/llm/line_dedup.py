"""Removal of lines that other documents already hold.

Hashes of all lines are range-partitioned and sorted by (hash, document, position), so each
run of equal hashes starts with the document that may keep the line. A task streams its
sorted rows and names the positions to drop; a hash with very many occurrences simply spans
several partitions, whose edges are settled afterwards from two short summaries per task.
The result is one compressed bitmap per changed document, not text.

Rows without an id are neither compared nor changed. Rows that share an id count as one
document, and each gets its own bitmap. A null text is one empty line.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.llm.tables import staged, text_key

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DROP, FIRST, RUN = 0, 1, 2
ORDER = ["h1", "h2", "doc_id", "text_key", "pos"]
FOUND = "kind int, h1 long, h2 long, doc_id long, text_key long, pos int"


def line_key(line: Column) -> Column:
    """What makes two lines equal: blanks at the ends and ASCII case don't count."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
        F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("pos", "line"))
    keys = lines.select("doc_id", "text_key", "pos", line_key(F.col("line")).alias("key"))
    return keys.filter(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "text_key", "pos")


def _rows(kind: int, *columns: np.ndarray) -> pa.RecordBatch:
    n = len(columns[0])
    return pa.RecordBatch.from_arrays([pa.array(np.full(n, kind, np.int32)), *map(pa.array, columns)],
                                      ["kind", *ORDER])


def _first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions to drop in sorted rows. Lines of the first document of the partition's
    first run are marked FIRST, as an earlier partition may hold the run's true start; RUN
    rows say with which document the first and last runs start here."""
    first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc, key, pos = columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        new = np.append(True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1]))
        owner = doc[np.maximum.accumulate(np.where(new, np.arange(len(h1)), 0))]
        if last is not None:
            owner = np.where((h1 == last[0]) & (h2 == last[1]), last[2], owner)
        first = first or (h1[0], h2[0], doc[0])
        last = (h1[-1], h2[-1], owner[-1])
        late = doc != owner
        yield _rows(DROP, *(c[late] for c in columns))
        unsure = (h1 == first[0]) & (h2 == first[1]) & ~late
        yield _rows(FIRST, *(c[unsure] for c in columns))
    if first is not None:
        h1, h2, doc = (np.array(x, np.int64) for x in zip(first, last))
        yield _rows(RUN, h1, h2, doc, doc * 0, np.zeros(2, np.int32))


def dropped_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, text_key, pos) of every line with a key of ``min_chars`` or more that a
    document with a smaller id also holds."""
    hashes = staged(line_hashes(docs, min_chars), "line-hashes")
    ordered = hashes.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    found = staged(ordered.mapInArrow(_first_occurrences, FOUND), "line-runs")
    starts = found.filter(F.col("kind") == RUN).groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"))
    at_edges = found.filter(F.col("kind") == FIRST).join(starts, ["h1", "h2"]).filter(F.col("owner") < F.col("doc_id"))
    columns = ["doc_id", "text_key", "pos"]
    return found.filter(F.col("kind") == DROP).select(columns).union(at_edges.select(columns))


def _pack(dropped: np.ndarray) -> bytes:
    keep = np.ones(int(dropped.max()) // 8 * 8 + 8, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def unpack_bitmap(bitmap: bytes | None, n_lines: int) -> np.ndarray:
    """One flag per line: kept or not. Lines past the bitmap's end are kept."""
    keep = np.ones(n_lines, bool)
    if bitmap is not None:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:n_lines].astype(bool)
        keep[:len(bits)] = bits
    return keep


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, text_key, keep_bitmap) of each document that loses lines."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            packed = [_pack(x.values.to_numpy()) for x in lists]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                             ["doc_id", "text_key", "keep_bitmap"])

    lists = dropped_lines(docs, min_chars).groupBy("doc_id", "text_key").agg(F.collect_list("pos").alias("dropped"))
    return lists.mapInArrow(pack, "doc_id long, text_key long, keep_bitmap binary")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, bitmap in zip(batch.column("text"), batch.column("keep_bitmap")):
            text, bitmap = text.as_py() or "", bitmap.as_py()
            if bitmap is None:
                lines, dropped = text.count("\n") + 1, 0
            else:
                parts = text.split("\n")
                keep = unpack_bitmap(bitmap, len(parts))
                lines, dropped = len(parts), int((~keep).sum())
                text = "\n".join(p for p, k in zip(parts, keep) if k)
            texts.append(text)
            n_lines.append(lines)
            n_dropped.append(dropped)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
             pa.array(texts, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept_sha256", "text"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Every document with its bitmap applied: doc_id, n_lines before, n_dropped,
    kept_sha256 and the text that is left."""
    bitmaps = keep_bitmaps(docs, min_chars).withColumnsRenamed({"doc_id": "of_doc", "text_key": "of_text"})
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("text_key"))
    joined = rows.join(bitmaps, (rows.doc_id == bitmaps.of_doc) & (rows.text_key == bitmaps.of_text), "left")
    return joined.select("doc_id", "text", "keep_bitmap").mapInArrow(
        _apply, "doc_id long, n_lines long, n_dropped long, kept_sha256 string, text string")
