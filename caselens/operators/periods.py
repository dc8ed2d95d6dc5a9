"""Published states of a key as periods in which they were valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(at: str) -> Column:
    """Instants as numbers; NULL stands for the time before all others."""
    return F.coalesce(F.unix_micros(at), F.lit(-(1 << 62)))


def periods_of(versions: DataFrame, key: str, at: str, values: Sequence[str],
               open_periods: DataFrame | None = None) -> DataFrame:
    """``key``, valid_from, valid_to and the values of each stretch of equal versions. With
    ``open_periods``, only versions after their start count and continue them.

    Rows that compete for one version are reduced to the least of them before keys are brought
    together, so a key costs no more rows than it has versions."""
    state = F.struct(*values)
    news = versions.groupBy(key, F.col(at).alias("valid_from")).agg(F.min(state).alias("_state")).withColumn(
        "_open", F.lit(False))
    if open_periods is not None:
        news = news.unionByName(open_periods.select(
            key, "valid_from", state.alias("_state"), F.lit(True).alias("_open")))
    of_key = Window.partitionBy(key)
    begun = F.max(F.when(F.col("_open"), F.col("_at"))).over(of_key)
    news = news.withColumn("_at", _order("valid_from")).withColumn("_begun", begun).filter(
        F.col("_open") | F.col("_begun").isNull() | (F.col("_at") > F.col("_begun")))
    in_order = of_key.orderBy("_at")
    changed = F.lag("_at").over(in_order).isNull() | ~F.col("_state").eqNullSafe(F.lag("_state").over(in_order))
    kept = news.withColumn("_changed", changed).filter("_changed")
    return kept.withColumn("valid_to", F.lead("valid_from").over(in_order)).select(
        key, "valid_from", "valid_to", *(F.col(f"_state.{v}").alias(v) for v in values))
