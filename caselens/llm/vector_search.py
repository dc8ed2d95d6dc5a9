"""Exact nearest vectors by inner product, skipping blocks that can't hold any.

Vectors are put in order of the nearest of some pivots, so that neighbours lie together, and
cut into blocks. A block keeps its largest and smallest value per component. These give the
highest score that a query could reach in it. Each query takes the blocks in order of that bound
and stops when the bound falls below its k-th best score: what is left can't change the result.

Each task first answers the queries of its own share of the vectors. The scores found there then
let most other shares be passed over block by block. Shares are cut by pivot and id, so a vector
that repeats very often is spread over many of them. No task holds more than one share, and
queries reach it in chunks.

Components are whole numbers: ``floor(scale * x)``. Scores are exact. A vector that is null or
holds a null, an infinite or a not-a-number component takes no part, nor does one with a component
above 2**27 in size, whose scores would not fit a 64-bit number. Vectors of different lengths are
compared as if the shorter one ended in zeros. Rows without an id take no part; of rows that share
an id, the one with the greatest vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.tables import staged

#: Vectors per block, per share at most (about), and fewest shares.
BLOCK, SHARE, SHARES = 64, 1 << 18, 64
#: Vectors drawn to serve as pivots. They only decide the order; any would give right results.
PIVOTS = 512
QUERIES_AT_ONCE = 1024
LARGEST = 1 << 27

VECTORS, QUERIES, FOUND = 0, 1, 2
PARTS = "kind int, share int, width int, ids binary, vectors binary, least binary, found_ids binary, found_scores binary"
NAMES = [part.split()[0] for part in PARTS.split(", ")]
NONE = np.iinfo(np.int64).min


def whole_numbers(df: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(vec_id, vector) with whole components, one row per id."""
    x = F.transform(vector_column, lambda v: F.floor(v.cast("double") * F.lit(float(scale))))
    fits = F.forall(vector_column, lambda v: F.coalesce(
        F.abs(v.cast("double")) < F.lit(LARGEST / scale), F.lit(False)))    # false for null and NaN too
    rows = df.filter(F.col(id_column).isNotNull() & F.coalesce(fits, F.lit(False)))
    return rows.select(F.col(id_column).cast("long").alias("vec_id"), x.cast("array<int>").alias("vector")).groupBy(
        "vec_id").agg(F.max("vector").alias("vector"))


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Lists as rows of a matrix, padded with zeros."""
    lengths = np.asarray(vectors.value_lengths().to_numpy(zero_copy_only=False), np.int64)
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))), np.int32)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


class Share:
    """The vectors of one task in blocks, and the search in them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        starts = np.arange(0, len(ids), BLOCK)
        self.ids, self.vectors, self.starts = ids, vectors, starts
        self.highest = np.maximum.reduceat(vectors, starts, axis=0)
        self.lowest = np.minimum.reduceat(vectors, starts, axis=0)
        self.first_id = np.minimum.reduceat(ids, starts)
        self.norm = np.sqrt((vectors.astype(float) ** 2).sum(1).max())

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """(query number, id, score) of each query's ``k`` best vectors here, without its own
        and without those that score below ``least``, in order of score and id."""
        width = max(queries.shape[1], self.vectors.shape[1])
        queries, vectors, highest, lowest = (
            _widened(m, width) for m in (queries, self.vectors, self.highest, self.lowest))
        # Floating-point products are exact while no partial sum can exceed the mantissa.
        size = self.norm * np.sqrt((queries.astype(float) ** 2).sum(1).max(initial=0))
        kind = np.float32 if size < 1 << 23 else np.float64 if size < 1 << 52 else np.int64
        queries, vectors, highest, lowest = (m.astype(kind) for m in (queries, vectors, highest, lowest))
        bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        kth, kth_id = least.copy(), np.full(len(ids), np.iinfo(np.int64).max)
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        done, take = 0, 1
        while done < order.shape[1]:
            blocks = order[:, done:done + take]
            bound = np.take_along_axis(bounds, blocks, 1)
            useful = (bound > kth[:, None]) | (bound == kth[:, None]) & (self.first_id[blocks] < kth_id[:, None])
            if not (bound[:, 0] >= kth).any():
                break
            query, column = np.nonzero(useful)
            block = blocks[query, column]
            by_block = np.argsort(block, kind="stable")
            query, block = query[by_block], block[by_block]
            found = [best]
            for some in np.split(query, np.flatnonzero(np.diff(block)) + 1) if len(query) else ():
                start = self.starts[block[0]]
                block = block[len(some):]
                score = queries[some] @ vectors[start:start + BLOCK].T
                here = self.ids[start:start + BLOCK]
                other = here != ids[some][:, None]
                floor = kth[some]
                if len(here) > k + 1:    # at least k others in this block alone reach this score
                    floor = np.maximum(floor, np.partition(score, -k - 1, axis=1)[:, -k - 1].astype(np.int64))
                row, place = np.nonzero((score >= floor[:, None]) & other)
                found.append((some[row], here[place], score[row, place].astype(np.int64)))
            best = _best(*(np.concatenate(c) for c in zip(*found)), k)
            last = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
            ends = np.searchsorted(best[0], last, side="right") - 1
            kth[last], kth_id[last] = best[2][ends], best[1][ends]
            done, take = done + take, take * 2
        return best


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], ids[keep], score[keep]


def _parts(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32()] * 3 + [pa.binary()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], NAMES)


def _answer(share: Share, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple:
    """Results as columns of PARTS, with each query's k-th score, or ``least``."""
    query, found, score = share.search(ids, queries, k, least)
    full = np.bincount(query, minlength=len(ids)) == k
    least = least.copy()
    least[full] = score[np.searchsorted(query, np.flatnonzero(full), side="right") - 1]
    return ids[query], found, score, least


def nearest_vectors(df: DataFrame, every: int, k: int, scale: int = 256, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best vectors for every row whose id is divisible by ``every``: query_id, rank
    from 1, vec_id and score, equal scores by smaller id."""
    rows = staged(whole_numbers(df, id_column, vector_column, scale), "whole-vectors")
    n = rows.count()
    shares = max(SHARES, -(-n // SHARE))
    drawn = rows.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("vector").toArrow().column(0).combine_chunks()
    pivots = np.unique(_matrix(drawn), axis=0).astype(np.float32) if len(drawn) else np.zeros((1, 0), np.float32)
    pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), pivots.shape[1])
            nearest = (vectors[:, :pivots.shape[1]].astype(np.float32) @ pivots.T).argmax(1)
            yield pa.RecordBatch.from_arrays([pa.array(nearest.astype(np.int32)), *batch.columns],
                                             ["pivot", "vec_id", "vector"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's share, and its own queries with what they find in it."""
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        number = TaskContext.get().partitionId()
        width = max(int(b.column("vector").value_lengths().to_numpy(zero_copy_only=False).max()) for b in held)
        ids = np.concatenate([b.column("vec_id").to_numpy() for b in held])
        vectors = np.concatenate([_matrix(b.column("vector"), width) for b in held])
        share = Share(ids, vectors)
        for a in range(0, len(ids), SHARE // 16):
            some = slice(a, a + SHARE // 16)
            yield _parts([(VECTORS, number, width, ids[some].tobytes(), vectors[some].tobytes(), b"", b"", b"")])
        asked = np.flatnonzero(ids % every == 0)
        for a in range(0, len(asked), QUERIES_AT_ONCE):
            some = asked[a:a + QUERIES_AT_ONCE]
            query, found, score, least = _answer(share, ids[some], vectors[some], k, np.full(len(some), NONE))
            yield _parts([
                (QUERIES, number, width, ids[some].tobytes(), vectors[some].tobytes(), least.tobytes(), b"", b""),
                (FOUND, number, 0, query.tobytes(), b"", b"", found.tobytes(), score.tobytes())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries of other shares, after the share's own vectors."""
        number, held, share = None, [], None
        for batch in batches:
            for part in batch.to_pylist():
                ids = np.frombuffer(part["ids"], np.int64)
                vectors = np.frombuffer(part["vectors"], np.int32).reshape(len(ids), part["width"])
                if part["share"] != number:
                    number, held, share = part["share"], [], None
                if part["kind"] == VECTORS:
                    held.append((ids, vectors))
                    continue
                share = share or Share(*(np.concatenate(c) for c in zip(*held)))
                held = []
                query, found, score, _ = _answer(share, ids, vectors, k, np.frombuffer(part["least"], np.int64))
                yield _parts([(FOUND, number, 0, query.tobytes(), b"", b"", found.tobytes(), score.tobytes())])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int64)
                       for c in ("ids", "found_ids", "found_scores")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    placed = rows.mapInArrow(place, "pivot int, vec_id long, vector array<int>")
    order = ["pivot", "vec_id"]
    parts = staged(placed.repartitionByRange(shares, *order).sortWithinPartitions(*order).mapInArrow(index, PARTS),
                   "vector-shares")
    numbers = [r.share for r in parts.filter(F.col("kind") == VECTORS).select("share").distinct().collect()]
    others = F.array_remove(F.lit(numbers).cast("array<int>"), F.col("share"))
    queries = parts.filter(F.col("kind") == QUERIES).withColumn("share", F.explode(others))
    sent = parts.filter(F.col("kind") == VECTORS).unionByName(queries)
    elsewhere = sent.repartitionById(max(numbers, default=0) + 1, "share").sortWithinPartitions(
        "share", "kind").mapInArrow(search, PARTS)
    found = parts.filter(F.col("kind") == FOUND).unionByName(elsewhere).mapInArrow(
        pairs, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
