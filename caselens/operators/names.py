"""The entry of a name list that a misspelt name means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_names(names: DataFrame, known: DataFrame, within: str, name: str, code: str, max_distance: int) -> DataFrame:
    """For each distinct (``within``, ``name``) of ``names``, the ``code`` of the one entry of
    ``known`` with the same ``within`` whose ``name`` takes fewest edits of single characters to
    reach, at most ``max_distance``. Names without an entry, or with several equally near ones,
    are absent. Only entries of a similar length are compared."""
    asked = names.select(within, name).dropna().distinct()
    lengths = F.sequence(F.char_length(name) - max_distance, F.char_length(name) + max_distance)
    entries = known.select(F.col(within), F.col(name).alias("_entry"), F.col(code), F.char_length(name).alias("_length"))
    pairs = asked.withColumn("_length", F.explode(lengths)).join(entries, [within, "_length"])
    distance = F.levenshtein(name, "_entry", max_distance)
    near = pairs.withColumn("distance", distance).filter(F.col("distance") >= 0)
    best = near.groupBy(within, name).agg(
        F.min(F.struct("distance", code)).alias("_low"), F.max(F.struct(-F.col("distance"), code)).alias("_high"))
    return best.filter(F.col(f"_low.{code}") == F.col(f"_high.{code}")).select(within, name, f"_low.{code}", "_low.distance")
