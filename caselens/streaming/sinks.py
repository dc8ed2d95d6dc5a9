"""Exactly-once output for ``foreachBatch``: a log of committed micro-batch outputs.

Spark may run a micro-batch again after a failure, with the same batch id and the
same input. Each run of a batch writes its output to a fresh folder and then
creates a commit marker; readers take exactly one committed output per batch id.
A replayed batch therefore never counts twice, and a run stopped midway leaves an
output without a marker that no reader sees. Nothing is deleted.

So that reading does not slow down as batches pile up, the outputs of finished batches
are written together once in a while, as a segment. Readers take the segments and only
the batches after them. A segment holds batches before the present one, which Spark
never runs again, and has a marker of its own: a run stopped while writing one changes
nothing, and the next segment covers those batches as well.

Layout::

    <log>/batches/batch_id=<n>/attempt=<uuid>/part-*.parquet
    <log>/_commits/<n // BATCHES_PER_FOLDER>/<n>-<uuid>
    <log>/segments/<first>-<last>-<uuid>/part-*.parquet
    <log>/_segments/<first>-<last>-<uuid>
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.sources.tables import _hadoop

#: Markers of so many batches share a folder, so that readers can pass over old ones.
BATCHES_PER_FOLDER = 100


def _after(segments: list[str]) -> int:
    """The first batch that no segment holds."""
    return int(segments[-1].split("-")[1]) + 1 if segments else 0


class BatchLog:
    """The log at ``path``. With ``merge``, which reduces rows (with their ``batch_id``) to those
    that still count, every segment starts at the first batch and holds the merged rows of
    all; without it a segment holds all rows since the segment before. ``segment_every`` is
    the number of batches between segments; None writes none, which suits large outputs that
    are not worth storing twice."""

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame] | None = None,
                 segment_every: int | None = BATCHES_PER_FOLDER):
        self.path = path.rstrip("/")
        self.merge = merge
        self.segment_every = segment_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's output and commit it."""
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(
            f"{self.path}/batches/batch_id={batch_id}/attempt={attempt}")
        self._mark(df.sparkSession, f"_commits/{batch_id // BATCHES_PER_FOLDER}/{batch_id}-{attempt}")
        if self.segment_every and batch_id and batch_id % self.segment_every == 0:
            self._write_segment(df.sparkSession, batch_id - 1)

    def _write_segment(self, spark: SparkSession, last: int) -> None:
        segments = self.segments(spark)
        first = _after(segments)
        batches = self.committed(spark, first, last)
        if not batches:
            return
        rows = self._rows(spark, segments if self.merge else [], batches)
        name = f"{0 if self.merge else first}-{last}-{uuid.uuid4().hex}"
        (self.merge(rows) if self.merge else rows).write.parquet(f"{self.path}/segments/{name}")
        self._mark(spark, f"_segments/{name}")

    def _mark(self, spark: SparkSession, name: str) -> None:
        fs, marker = _hadoop(spark, f"{self.path}/{name}")
        fs.create(marker, False).close()

    def _names(self, spark: SparkSession, folder: str) -> list[str]:
        fs, path = _hadoop(spark, f"{self.path}/{folder}")
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def segments(self, spark: SparkSession) -> list[str]:
        """Committed segments that together hold each of their batches once, oldest first."""
        chosen, before = [], None
        for first, last, name in sorted(((*map(int, n.split("-")[:2]), n) for n in self._names(spark, "_segments")),
                                        key=lambda s: (-s[1], s[0], s[2])):
            if before is None or last < before:
                chosen.append(name)
                before = first
        return chosen[::-1]

    def committed(self, spark: SparkSession, first: int = 0, last: int | None = None) -> dict[int, str]:
        """batch id -> the one committed attempt that readers use, from ``first`` to ``last``."""
        chosen: dict[int, str] = {}
        for folder in self._names(spark, "_commits"):
            if int(folder) < first // BATCHES_PER_FOLDER:
                continue
            for name in self._names(spark, f"_commits/{folder}"):
                batch, attempt = name.split("-", 1)
                if first <= int(batch) and (last is None or int(batch) <= last):
                    chosen.setdefault(int(batch), attempt)
        return chosen

    def _rows(self, spark: SparkSession, segments: list[str], batches: dict[int, str]) -> DataFrame:
        """Rows of segments and of single batches, at least one of either."""
        parts = []
        if segments:
            parts.append(spark.read.parquet(*(f"{self.path}/segments/{s}" for s in segments)))
        if batches:
            paths = [f"{self.path}/batches/batch_id={b}/attempt={a}" for b, a in sorted(batches.items())]
            df = spark.read.option("basePath", f"{self.path}/batches").parquet(*paths)
            parts.append(df.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("int")))
        return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """All committed rows that count, with their ``batch_id``; empty when none exist."""
        segments = self.segments(spark)
        batches = self.committed(spark, _after(segments))
        if not segments and not batches:
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))
        return self._rows(spark, segments, batches)
