"""Latest-version merges of snapshot rows.

A key's latest version is chosen with a deduplication ranked by snapshot time
(newest first; rows without a snapshot count as older than any snapshot), so the
merge is a single shuffle on the key with a partial top-1 per task before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.operators.dedup import deduplicate


def latest_per_key(df: DataFrame, key: str, version: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key (NULL keys one key): the row with the greatest ``version``;
    NULL versions rank last; ties go to the first row in ascending ``tiebreak``."""
    order: list[Column] = [F.col(version).desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in tiebreak]
    return deduplicate(df, [key], order)


def changed_values(before: DataFrame, after: DataFrame, key: str, column: str) -> DataFrame:
    """Keys present in both frames whose ``column`` differs, NULL being a value of its
    own. Both sides must already hold one row per key."""
    b = before.select(key, F.col(column).alias(f"{column}_before"))
    a = after.select(key, F.col(column).alias(f"{column}_after"), *[c for c in after.columns if c not in (key, column)])
    joined = b.join(a, key, "inner")
    return joined.filter(~F.col(f"{column}_before").eqNullSafe(F.col(f"{column}_after")))
