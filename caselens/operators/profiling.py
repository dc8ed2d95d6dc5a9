"""Null profiling and data-dependent removal of sparse columns.

The profile is one aggregate pass over the table (one partial aggregate per task,
one row to the driver), never a job per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions.cohort import safe_rate

#: Columns per aggregate. Spark generates no code for plans of more than 100 fields.
PROFILED_TOGETHER = 60
PROFILE_SCHEMA = "column_name string, position int, null_count bigint, row_count bigint, null_pct double"


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, position (1-based), null_count, row_count and
    null_pct = 100 * null_count / row_count (NULL when there are no rows).
    Empty or blank text and NaN are values, not NULLs."""
    parts = [_null_profile(df, at) for at in range(0, max(len(df.columns), 1), PROFILED_TOGETHER)]
    return reduce(DataFrame.unionByName, parts)


def _null_profile(df: DataFrame, at: int) -> DataFrame:
    names = df.columns[at:at + PROFILED_TOGETHER]
    # count(c) counts non-NULL values; it is the cheapest aggregate per column.
    counts = [F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(names)]
    stats = df.agg(F.count(F.lit(1)).alias("row_count"), *counts)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(at + i + 1).alias("position"),
                 (F.col("row_count") - F.col(f"c{i}")).alias("null_count"))
        for i, c in enumerate(names)
    ])
    return (stats.select("row_count", F.inline(entries))
            .select("column_name", "position", "null_count", "row_count",
                    (F.lit(100.0) * safe_rate("null_count", "row_count")).alias("null_pct")))


def keep_rule(null_count: Column, row_count: Column, name: Column, threshold: float,
              protected: Iterable[str]) -> Column:
    """A column stays when nulls * 100 <= threshold * rows, when it is protected, or
    when the table is empty. Comparing products keeps exactly-at-threshold exact."""
    prot = list(protected)
    rule = (row_count == 0) | (null_count.cast("double") * 100.0 <= F.lit(float(threshold)) * row_count)
    if prot:
        rule = rule | name.isin(*prot)
    return rule


def sparse_decisions(profile: DataFrame, threshold: float = 70.0,
                     protected: Iterable[str] = ()) -> DataFrame:
    """Add ``kept`` to a null profile."""
    return profile.withColumn(
        "kept", keep_rule(F.col("null_count"), F.col("row_count"), F.col("column_name"),
                          threshold, protected))


@dataclass(frozen=True)
class SparseResult:
    """Outcome of :func:`drop_sparse_columns`."""

    frame: DataFrame          # the input restricted to kept columns, stored order kept
    report: DataFrame         # column_name, position, null_count, row_count, null_pct, kept
    kept: tuple[str, ...]
    dropped: tuple[tuple[str, float | None], ...]   # (name, null_pct) of dropped columns


def drop_sparse_columns(df: DataFrame, threshold: float = 70.0,
                        protected: Iterable[str] = ()) -> SparseResult:
    """Keep a column when its null share is at most ``threshold`` percent or it is
    protected; keep every column of an empty table. Runs one aggregate job; only the
    per-column profile (one row per column) reaches the driver."""
    rows = sparse_decisions(null_profile(df), threshold, protected).orderBy("position").collect()
    spark = df.sparkSession
    report = spark.createDataFrame(
        [tuple(r) for r in rows],
        PROFILE_SCHEMA + ", kept boolean")
    kept = tuple(r["column_name"] for r in rows if r["kept"])
    dropped = tuple((r["column_name"], r["null_pct"]) for r in rows if not r["kept"])
    return SparseResult(df.select(*[F.col(f"`{c}`") for c in kept]), report, kept, dropped)


def null_share_by_group(df: DataFrame, by: Sequence[Column | str], columns: Sequence[str],
                        prefix: str = "pct_null_") -> DataFrame:
    """Per group: rows and, for each column, 100 * NULL rows / rows as a double."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [(F.lit(100.0) * F.count_if(F.col(c).isNull()) / F.count(F.lit(1))).alias(prefix + c)
             for c in columns]
    return df.groupBy(*by).agg(*aggs)
