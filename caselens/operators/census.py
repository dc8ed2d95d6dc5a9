"""Daily census of open intervals (for example patients in intensive care per day).

Each interval adds +1 on its first day and -1 on the day after its last; the count
on a day is the running sum of these changes. The changes are summed per day with a
partial aggregate (one row per distinct day on the wire, however many intervals),
the running sum is computed per year with the totals of earlier years added, and
only then are runs of equal counts expanded to one row per day. Work grows with the
number of intervals plus the number of output days, never with interval lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_census_by(intervals: DataFrame, group: str, day: str = "day", count: str = "count") -> DataFrame:
    """The census of each ``group`` apart, NULL being one. A group has at most one row per
    day once its changes are summed, so its running sum stays small."""
    changes = intervals.select(group, F.explode(F.array(
        F.struct(F.col("start").alias("d"), F.lit(1).alias("delta")),
        F.struct(F.date_add("end", 1).alias("d"), F.lit(-1).alias("delta")))).alias("c")).select(group, "c.*")
    per_day = changes.groupBy(group, "d").agg(F.sum("delta").alias("delta"))
    in_order = Window.partitionBy(group).orderBy("d")
    level = per_day.select(group, "d", F.sum("delta").over(in_order).alias(count), F.lead("d").over(in_order).alias("until"))
    return level.filter(F.col(count) > 0).select(
        F.explode(F.sequence("d", F.date_sub("until", 1))).alias(day), group, count)


def daily_census(intervals: DataFrame, start: str = "start", end: str = "end",
                 day: str = "day", count: str = "count") -> DataFrame:
    """One row per day covered by at least one interval: ``day`` and ``count`` of
    intervals open on it. Intervals are inclusive date ranges; ``end`` must be on or
    after ``start`` (callers clamp it)."""
    changes = intervals.select(
        F.explode(F.array(
            F.struct(F.col(start).alias("d"), F.lit(1).alias("delta")),
            F.struct(F.date_add(F.col(end), 1).alias("d"), F.lit(-1).alias("delta")),
        )).alias("c")).select("c.*")
    per_day = changes.groupBy("d").agg(F.sum("delta").alias("delta"))
    per_day = per_day.withColumn("y", F.year("d"))
    # Running sum within each year, plus the net change of all earlier years.
    within = Window.partitionBy("y").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    per_day = per_day.withColumn("run", F.sum("delta").over(within))
    yearly = per_day.groupBy("y").agg(F.sum("delta").alias("net"))
    before = Window.orderBy("y").rowsBetween(Window.unboundedPreceding, -1)
    offsets = yearly.select("y", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("offset"))
    level = per_day.join(offsets, "y").select("d", "y", (F.col("run") + F.col("offset")).alias("level"))
    # Each change day holds its level until the next change day (exclusive).
    nxt_in_year = Window.partitionBy("y").orderBy("d")
    level = level.withColumn("next_d", F.lead("d").over(nxt_in_year))
    first_of_year = level.groupBy("y").agg(F.min("d").alias("first_d"))
    following = first_of_year.select(
        F.col("y"), F.lead("first_d").over(Window.orderBy("y")).alias("next_year_first"))
    level = level.join(following, "y").withColumn(
        "until", F.coalesce(F.col("next_d"), F.col("next_year_first")))
    runs = level.filter((F.col("level") > 0) & F.col("until").isNotNull())
    days = runs.select(F.explode(F.sequence(F.col("d"), F.date_sub(F.col("until"), 1))).alias(day),
                       F.col("level").cast("bigint").alias(count))
    return days
