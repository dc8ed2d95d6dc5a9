"""Seasonal levels of weekly counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A week this many standard deviations above its level is unusual.
UNUSUAL = 2.0


def seasonal_levels(weeks: DataFrame, by: str, week: str, count: str) -> DataFrame:
    """Adds ``level``, the count to expect in each week given a steady trend and a yearly wave, and
    ``unusual``, whether the count lies far above it. Unusual weeks would raise the level they are
    measured by, so the level is fitted a second time without them.

    ``weeks`` needs a row for each week of a group, also those without cases. The fit is least
    squares per group. Its terms are made independent of each other in turn, so each factor is a
    ratio of two sums over the group's weeks."""
    alike = Window.partitionBy(by)
    years = F.unix_date(week) / 365.25

    def factor(term: str, values: str) -> Column:
        """How much of ``term`` the used weeks of ``values`` hold."""
        used = F.col("_used") * F.col(term)
        total = F.sum(used * F.col(values)).over(alike)
        return F.coalesce(F.try_divide(total, F.nullif(F.sum(used * F.col(term)).over(alike), F.lit(0.0))), F.lit(0.0))

    def fitted(df: DataFrame) -> DataFrame:
        start = F.min(years).over(alike)
        df = df.withColumns({"_0": F.lit(1.0), "_1": years - start, "_2": F.sin(2 * math.pi * years),
                             "_3": F.cos(2 * math.pi * years)})
        for n in range(1, 4):
            df = df.withColumn(f"_{n}", F.col(f"_{n}") - sum(factor(f"_{k}", f"_{n}") * F.col(f"_{k}") for k in range(n)))
        df = df.withColumn("level", sum(factor(f"_{k}", count) * F.col(f"_{k}") for k in range(4)))
        error = F.col("_used") * F.pow(F.col(count) - F.col("level"), 2)
        spread = F.sqrt(F.sum(error).over(alike) / F.sum("_used").over(alike))
        # Rounding errors of a perfect fit aren't unusual.
        return df.withColumn("unusual", F.col(count) > F.col("level") + UNUSUAL * spread + 1e-6)

    first = fitted(weeks.withColumn("_used", F.lit(1.0)))
    again = fitted(first.withColumn("_used", F.when(F.col("unusual"), 0.0).otherwise(1.0)))
    return again.select(*weeks.columns, F.greatest("level", F.lit(0.0)).alias("level"), "unusual")
