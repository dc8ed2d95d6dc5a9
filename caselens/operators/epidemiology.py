"""Measures of risk over cases: outcomes by day with open cases, rates against those expected
from the mix of cases, and odds or rates compared within strata.

All of them count cases per group first, in partial aggregates, and do the rest on the counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.functions.cohort import safe_rate


def cumulative_incidence(cases: DataFrame, by: str, day: str, ended: Column, causes: Mapping[str, Column]) -> DataFrame:
    """Chance of each cause by every day on which cases end. ``day`` is the last day a case was
    followed, ``ended`` tells whether it ended then or was still open, and ``causes`` maps a
    result's name to the ends it counts. Causes compete: a case that ended by one can't end by
    another. Columns: ``by``, ``day``, at_risk and the causes' names."""
    counted = cases.groupBy(by, day).agg(
        F.count(F.lit(1)).alias("_cases"), F.count_if(ended).alias("_ends"),
        *(F.count_if(ended & cause).alias(f"_{name}") for name, cause in causes.items()))
    days = Window.partitionBy(by).orderBy(day)
    later = days.rowsBetween(0, Window.unboundedFollowing)
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counted.withColumn("at_risk", F.sum("_cases").over(later))
    open_ = F.coalesce(F.product(1 - F.col("_ends") / F.col("at_risk")).over(earlier), F.lit(1.0))
    curves = at_risk.withColumn("_open", open_).select(by, day, "_ends", "at_risk", *(
        F.sum(F.col("_open") * F.col(f"_{name}") / F.col("at_risk")).over(so_far).alias(name) for name in causes))
    return curves.filter("_ends > 0").drop("_ends")


def observed_and_expected(cases: DataFrame, by: str, strata: Sequence[str], events: Mapping[str, Column]) -> DataFrame:
    """Per group: ``cases``, and per event its observed rate, the rate expected if each stratum
    had its overall rate everywhere (``<event>_expected``), and their ratio (``<event>_ratio``,
    NULL if none is expected)."""
    cells = cases.groupBy(by, *strata).agg(F.count(F.lit(1)).alias("_n"), *(
        F.count_if(F.coalesce(hit, F.lit(False))).alias(f"_{e}") for e, hit in events.items()))
    alike = Window.partitionBy(*strata)
    cells = cells.withColumns({f"_{e}_expected": F.col("_n") * F.sum(f"_{e}").over(alike) / F.sum("_n").over(alike)
                               for e in events})
    groups = cells.groupBy(by).agg(F.sum("_n").alias("cases"), *(
        F.sum(f"_{e}{end}").alias(f"_{e}{end}") for e in events for end in ("", "_expected")))
    measures = [c for e in events for c in (
        safe_rate(f"_{e}", "cases").alias(e), safe_rate(f"_{e}_expected", "cases").alias(f"{e}_expected"),
        safe_rate(f"_{e}", f"_{e}_expected").alias(f"{e}_ratio"))]
    return groups.select(by, "cases", *measures)


def stratified_odds_ratio(rows: DataFrame, exposure: str, strata: Sequence[str], case: Column) -> DataFrame:
    """Odds of being a case per value of ``exposure``, compared with rows where it is NULL within
    each stratum and pooled by the method of Mantel and Haenszel. Columns: ``exposure``, cases,
    controls, odds_ratio (NULL if no stratum allows a comparison)."""
    cells = rows.groupBy(exposure, *strata).agg(F.count_if(case).alias("a"), F.count_if(~case).alias("b"))
    alike = Window.partitionBy(*strata)
    free = F.col(exposure).isNull()
    cells = cells.withColumns({"c": F.sum(F.when(free, F.col("a")).otherwise(0)).over(alike),
                               "d": F.sum(F.when(free, F.col("b")).otherwise(0)).over(alike)}).filter(~free)
    n = F.col("a") + F.col("b") + F.col("c") + F.col("d")
    return cells.groupBy(exposure).agg(
        F.sum("a").alias("cases"), F.sum("b").alias("controls"),
        safe_rate(F.sum(F.col("a") * F.col("d") / n), F.sum(F.col("b") * F.col("c") / n)).alias("odds_ratio"))


def matched_rates(cases: DataFrame, by: str, exposed: Column, strata: Sequence[str],
                  events: Mapping[str, Column]) -> DataFrame:
    """Rates of events among exposed cases and as many unexposed ones that agree in ``by`` and
    all ``strata``. Where one side has more cases than the other, all of them share its places
    evenly, so the result is the average over every way to pair cases off, without drawing
    or listing any pairs. Columns: ``by``, pairs, unmatched (cases on either side beyond those),
    and ``<event>_exposed`` and ``<event>_unexposed`` (NULL without pairs). Cases whose exposure is
    unknown don't count."""
    sides = {"exposed": exposed, "unexposed": ~exposed}
    cells = cases.groupBy(by, *strata).agg(
        *(F.count_if(side).alias(f"_{s}") for s, side in sides.items()),
        *(F.count_if(side & hit).alias(f"_{e}_{s}") for e, hit in events.items() for s, side in sides.items()))
    pairs = F.least("_exposed", "_unexposed")
    groups = cells.groupBy(by).agg(
        F.sum(pairs).alias("pairs"), F.sum(F.greatest("_exposed", "_unexposed") - pairs).alias("unmatched"),
        *(F.sum(F.try_divide(pairs * F.col(f"_{e}_{s}"), F.col(f"_{s}"))).alias(f"_{e}_{s}") for e in events for s in sides))
    return groups.select(by, "pairs", "unmatched", *(
        safe_rate(f"_{e}_{s}", "pairs").alias(f"{e}_{s}") for e in events for s in sides))
