"""Group counts, group rates and the severity measures shared by the cohort reports.

All of them are algebraic aggregates: Spark computes a partial aggregate in every
map task before the shuffle, so a group that holds a large share of the rows costs
one row per task on the wire.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions.cohort import safe_rate


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def group_count(df: DataFrame, by: Sequence[Column | str], name: str = "rows") -> DataFrame:
    """Rows per group; NULL is a group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def group_rates(df: DataFrame, by: Sequence[Column | str], conditions: Mapping[str, Column],
                count_name: str = "rows") -> DataFrame:
    """Rows per group and, for each named condition, the share of the group's rows for
    which it is true. NULL counts as false and stays in the denominator."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__n_{n}") for n, cond in conditions.items()]
    grouped = df.groupBy(*by).agg(*aggs)
    keys = [c for c in grouped.columns if c != count_name and not c.startswith("__n_")]
    return grouped.select(*keys, count_name, *[
        safe_rate(f"__n_{n}", count_name).alias(n) for n in conditions])


def severity(df: DataFrame, by: Sequence[Column | str], icu: Column, death: Column,
             names: Sequence[str] = ("total_casos", "taxa_uti", "taxa_letalidade")) -> DataFrame:
    """Cases, ICU rate and death rate per group; rates divide exact counts, and an
    unknown ICU status or outcome counts as no. Groups without cases are absent."""
    cases, icu_rate, death_rate = names
    return group_rates(df, by, {icu_rate: icu, death_rate: death}, count_name=cases)


def flag_prevalence(df: DataFrame, flags: Sequence[str], yes: Mapping[str, Column],
                    known: Mapping[str, Column] | None = None,
                    by: Sequence[str] = ()) -> DataFrame:
    """Per group and flag: cases, yes (and known) counts, and shares.

    One aggregate computes every flag's counts per group; the result, one row per
    group, is then turned into one row per (group, flag).
    """
    aggs = [F.count(F.lit(1)).alias("cases")]
    for i, f in enumerate(flags):
        aggs.append(F.count_if(F.coalesce(yes[f], F.lit(False))).alias(f"y{i}"))
        if known is not None:
            aggs.append(F.count_if(F.coalesce(known[f], F.lit(False))).alias(f"k{i}"))
    grouped = df.groupBy(*by).agg(*aggs)
    fields = lambda i, f: ([F.lit(f).alias("flag"), F.col(f"y{i}").alias("yes")]
                           + ([F.col(f"k{i}").alias("known")] if known is not None else []))
    entries = F.array(*[F.struct(*fields(i, f)) for i, f in enumerate(flags)])
    out = grouped.select(*by, "cases", F.inline(entries))
    cols = [*by, "flag", "cases", "yes"]
    extra = [safe_rate("yes", "cases").alias("share_yes")]
    if known is not None:
        cols.append("known")
        extra.append(safe_rate("yes", "known").alias("share_yes_known"))
    return out.select(*cols, *extra)
