"""Making places coarser until nobody stands alone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coarsen_places(rows: DataFrame, levels: Mapping[str, str], alike: Sequence[str], least: int,
                   names: tuple[str, str] = ("level", "place")) -> DataFrame:
    """Rows with the finest place at which at least ``least`` rows agree in it and in ``alike``.
    ``levels`` maps each level's name to its column, finest first; a level counts only the rows
    that no finer one took. Rows that fit no level are left out. NULLs agree with each other.

    Decisions are made on counts per combination, so a place with very many rows costs no more
    than a small one."""
    keys = [*levels.values(), *alike]
    cells = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_at", F.lit(None).cast("struct<level:string,place:string>"))
    for level, place in levels.items():
        left = F.when(F.col("_at").isNull(), F.col("_n")).otherwise(0)
        together = F.sum(left).over(Window.partitionBy(place, *alike))
        here = F.struct(F.lit(level).alias("level"), F.col(place).cast("string").alias("place"))
        cells = cells.withColumn("_at", F.coalesce("_at", F.when(together >= least, here)))
    found = cells.filter(F.col("_at").isNotNull()).select(*(F.col(k).alias(f"_{k}") for k in keys), "_at")
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return rows.join(found, same).select(
        F.col("_at.level").alias(names[0]), F.col("_at.place").alias(names[1]), *rows.columns)
