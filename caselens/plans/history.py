"""The stored history of notifications, extended by one snapshot after another.

Each version of the table holds the periods that ended since the version before, and all that
are still open. The history is the ended periods of all versions and the open ones of the newest:
a further snapshot never rewrites a period that has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions import decode, decode_flag
from caselens.operators.periods import periods_of
from caselens.plans import preset as P
from caselens.sources.tables import VERSIONS, committed_versions, table_exists, write_version

VALUES = ("hospital", "uti", "evolucao", "classi_fin")


def published_states(feed: DataFrame) -> DataFrame:
    """Key, snapshot_at (NULL for a feed without one) and the decoded values of each row."""
    at = F.col("snapshot_at") if "snapshot_at" in feed.columns else F.lit(None)
    return feed.select(P.KEY, at.cast("timestamp").alias("snapshot_at"),
                       *(decode_flag(c).alias(c) for c in VALUES[:2]),
                       *(decode(c, P.CODE_BOOKS[c]).alias(c) for c in VALUES[2:]))


def _part(spark: SparkSession, target: str, versions: list[str], part: str) -> DataFrame:
    return spark.read.parquet(*(f"{target.rstrip('/')}/{VERSIONS}/{v}/{part}" for v in versions))


def extend_history(states: DataFrame, target: str) -> None:
    """Add published states to the history at ``target``, which is created if absent. States up
    to the start of a key's open period change nothing, so a snapshot can be given again."""
    spark = states.sparkSession
    open_ = _part(spark, target, committed_versions(spark, target)[-1:], "open") if table_exists(spark, target) else None
    periods = periods_of(states, P.KEY, "snapshot_at", VALUES, open_)
    write_version({"ended": periods.filter("valid_to IS NOT NULL"), "open": periods.filter("valid_to IS NULL")}, target)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """All periods: nu_notific, valid_from, valid_to (NULL: still valid) and the values."""
    versions = committed_versions(spark, target)
    return _part(spark, target, versions, "ended").unionByName(_part(spark, target, versions[-1:], "open"))
