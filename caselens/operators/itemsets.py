"""Sets of items that many rows hold together, with other measures of those rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequent_sets(baskets: DataFrame, items: str, min_count: int, conditions: Mapping[str, Column],
                  min_size: int = 2) -> DataFrame:
    """Every set of ``min_size`` items or more that ``min_count`` rows hold, whatever else they
    hold: the set in order, ``rows``, and per condition how many of those rows meet it.

    The sets come from a distributed FP-growth. Rows are then reduced to their frequent items and
    counted per distinct combination, and only those combinations are compared with the sets."""
    held = baskets.withColumn(items, F.array_distinct(items))
    support = min(max((min_count - 0.5) / max(held.count(), 1), 0.0), 1.0)
    sets = FPGrowth(itemsCol=items, minSupport=support).fit(held).freqItemsets.select(
        F.array_sort("items").alias("_set"), F.col("freq").alias("rows")).filter(F.col("rows") >= min_count)
    # Each item is in min_count rows, so there are few of them, however many rows there are.
    common = [r[0] for r in sets.filter(F.size("_set") == 1).select(F.col("_set")[0]).collect()]
    reduced = F.array_sort(F.array_intersect(items, F.lit(common).cast("array<string>")))
    combinations = held.groupBy(reduced.alias("_held")).agg(*(
        F.count_if(F.coalesce(hit, F.lit(False))).alias(name) for name, hit in conditions.items()))
    parts = combinations.filter(F.size("_held") >= min_size).withColumn("_first", F.explode("_held"))
    sets = sets.filter(F.size("_set") >= min_size)
    inside = parts.join(sets.withColumn("_first", F.col("_set")[0]), "_first").filter(
        F.size(F.array_except("_set", "_held")) == 0)
    return inside.groupBy(F.col("_set").alias(items)).agg(F.first("rows").alias("rows"), *(
        F.sum(name).alias(name) for name in conditions))
