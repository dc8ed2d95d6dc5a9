"""Data-quality checks that return their findings as DataFrames.

Each check counts violations with exact aggregates (never approximate), so it can
gate a load of any size; NULLs are ignored unless a check says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(AssertionError):
    """Raised by :func:`enforce` when a check reports violations."""


def check_unique(df: DataFrame, key: str, name: str | None = None,
                 key_expr: Column | None = None) -> DataFrame:
    """Surplus rows among non-NULL keys: count(key) - count(distinct key)."""
    k = key_expr if key_expr is not None else F.col(key)
    return df.agg((F.count(k) - F.count_distinct(k)).alias("violations")).select(
        F.lit(name or key).alias("column_name"), "violations")


def check_not_null(df: DataFrame, key: str, name: str | None = None) -> DataFrame:
    """Rows whose key is NULL (empty or blank text is not NULL)."""
    return df.agg(F.count_if(F.col(key).isNull()).alias("violations")).select(
        F.lit(name or key).alias("column_name"), "violations")


def check_predicate(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """Rows where an invariant is false; ``violations`` ignores NULL (unknown) and
    ``violations_with_null`` counts it as a violation."""
    return df.agg(
        F.count_if(~predicate).alias("violations"),
        F.count_if(~F.coalesce(predicate, F.lit(False))).alias("violations_with_null"),
    ).select(F.lit(name).alias("check_name"), "violations", "violations_with_null")


def check_accepted_values(df: DataFrame, allowed: Mapping[str, Iterable[str]],
                          names: Mapping[str, str] | None = None) -> DataFrame:
    """Distinct non-NULL values outside each column's allowed set, with their rows.
    NULL is never reported and never part of an allowed set."""
    names = names or {}
    entries = F.array(*[
        F.struct(F.lit(names.get(c, c)).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.coalesce(~F.col(c).isin(*[v for v in vals if v is not None]), F.lit(False)).alias("bad"))
        for c, vals in allowed.items()
    ])
    exploded = df.select(F.inline(entries)).filter(F.col("bad") & F.col("value").isNotNull())
    return exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def quality_suite(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Run several checks in one aggregate pass; each entry maps a check name to an
    aggregate expression giving its violation count. One row per check."""
    stats = df.agg(*[expr.cast("bigint").alias(f"v{i}") for i, expr in enumerate(checks.values())])
    entries = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"v{i}").alias("violations"))
                        for i, n in enumerate(checks)])
    return stats.select(F.inline(entries))


def surplus_keys(key: Column) -> Column:
    """Aggregate: non-NULL keys minus distinct ones."""
    return F.count(key) - F.count_distinct(key)


def null_rows(c: Column) -> Column:
    return F.count_if(c.isNull())


def false_rows(predicate: Column) -> Column:
    return F.count_if(~predicate)


def distinct_outside(c: Column, allowed: Sequence[str]) -> Column:
    """Aggregate: number of distinct non-NULL values outside ``allowed``."""
    return F.count_distinct(F.when(~c.isin(*allowed), c))


def enforce(results: DataFrame, count_column: str = "violations") -> None:
    """Fail when any check result row has a positive count (collects the small result)."""
    bad = [r.asDict() for r in results.filter(F.col(count_column) > 0).collect()]
    if bad:
        raise DataQualityError(f"data-quality checks failed: {bad}")


def suite_passed(results: DataFrame, count_column: str = "violations") -> bool:
    return results.filter(F.col(count_column) > 0).isEmpty()
