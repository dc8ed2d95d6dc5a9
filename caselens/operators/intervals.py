"""Confidence intervals of rates whose cases come in clusters, such as hospitals."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions.cohort import safe_rate

DRAWS, LEVEL = 400, 0.95


def times_drawn(*of: Column | str) -> Column:
    """How often something is drawn when as many things are drawn with replacement as there are:
    a Poisson number with mean 1, always the same for the same values of ``of``."""
    chance = F.pmod(F.xxhash64(*of), F.lit(1 << 40)) / (1 << 40)
    below = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(12)]
    return sum(F.when(chance >= p, 1).otherwise(0) for p in below)


def clustered_rates(cases: DataFrame, by: str, cluster: str, events: Mapping[str, Column], draws: int = DRAWS,
                    level: float = LEVEL) -> DataFrame:
    """Per group: cases, clusters and, per event, its rate with the bounds of its confidence interval
    (``<event>_low``, ``<event>_high``). Clusters are drawn again and again as wholes, so the
    intervals widen when cases of one cluster fare alike. Cases are counted per cluster first and
    only the counts are drawn. Cases without a cluster form one."""
    counts = cases.groupBy(by, cluster).agg(F.count(F.lit(1)).alias("_n"), *(
        F.count_if(F.coalesce(hit, F.lit(False))).alias(f"_{e}") for e, hit in events.items()))
    # Draw 0 takes every cluster once and so gives the rates themselves.
    times = F.when(F.col("_draw") == 0, 1).otherwise(times_drawn(F.coalesce(F.col(cluster), F.lit("")), "_draw"))
    drawn = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(draws))).alias("_draw")).withColumn("_times", times)
    rates = drawn.groupBy(by, "_draw").agg(
        F.sum("_n").alias("cases"), F.count(F.lit(1)).alias("clusters"), F.sum(F.col("_times") * F.col("_n")).alias("_all"),
        *(F.sum(F.col("_times") * F.col(f"_{e}")).alias(f"_{e}") for e in events))
    first, tail = F.col("_draw") == 0, (1 - level) / 2
    measures = [m for e in events for m in (
        F.max(F.when(first, safe_rate(f"_{e}", "_all"))).alias(e),
        F.percentile(F.when(~first, safe_rate(f"_{e}", "_all")), F.lit(tail)).alias(f"{e}_low"),
        F.percentile(F.when(~first, safe_rate(f"_{e}", "_all")), F.lit(1 - tail)).alias(f"{e}_high"))]
    return rates.groupBy(by).agg(F.max("cases").alias("cases"), F.max("clusters").alias("clusters"), *measures)
