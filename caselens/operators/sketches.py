"""Approximate distinct counts over any span of weeks, from one stored sketch per group and week.

A sketch takes a few kilobytes however many rows it stands for. Sketches merge, in any order and
also with themselves, so late rows are added without reading earlier ones again, and rows that
arrive twice change nothing. Counts are within about 3% of the exact ones, and practically
exact up to some hundred values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.sources.tables import read_table, replace_table, table_exists

#: Base-2 logarithm of a sketch's number of registers: 4,096 of them.
PRECISION = 12


def add_to_sketches(rows: DataFrame, target: str, by: str, week: str, value: str) -> None:
    """Add the values of ``rows`` to the table of sketches stored at ``target``, which is made if
    there is none. Rows without a week or a value don't count; NULL groups form one group."""
    counted = rows.filter(F.col(week).isNotNull() & F.col(value).isNotNull())
    sketches = counted.groupBy(by, week).agg(F.hll_sketch_agg(value, PRECISION).alias("sketch"))
    spark = rows.sparkSession
    if table_exists(spark, target):
        sketches = read_table(spark, target).unionByName(sketches).groupBy(by, week).agg(
            F.hll_union_agg("sketch").alias("sketch"))
    replace_table(sketches, target)


def trailing_distinct(sketches: DataFrame, by: str, week: str, weeks: int) -> DataFrame:
    """Per group and week up to the last one of any group: distinct values in that ``week``
    (``in_week``, maybe 0) and in the ``weeks`` weeks that end with it (``in_period``). A group has
    no row for periods in which it has no values."""
    newest = sketches.agg(F.max(week)).first()[0]
    ends = F.sequence(F.lit(0), F.lit(weeks - 1))
    spread = sketches.select(by, F.explode(ends).alias("later"), F.col(week).alias("of"), "sketch").select(
        by, F.date_add("of", F.col("later") * 7).alias(week), "later", "sketch").filter(F.col(week) <= F.lit(newest))
    own = F.max(F.when(F.col("later") == 0, F.hll_sketch_estimate("sketch")))
    return spread.groupBy(by, week).agg(F.coalesce(own, F.lit(0)).alias("in_week"),
                                        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("in_period"))
