"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caselens.operators.cleaning import lowercase_columns
from caselens.sources.parquet import table_path

CURRENT = "notifications"
PRIOR = "notifications_prior"
REVISIONS = "notification_revisions"
MUNICIPALITIES = "municipalities"


def raw(spark: SparkSession, data_dir: str, name: str = CURRENT) -> DataFrame:
    """A table as stored, with its own schema and name case."""
    return spark.read.parquet(table_path(data_dir, name))


def lowered(spark: SparkSession, data_dir: str, name: str = CURRENT) -> DataFrame:
    """A table with lowercased column names (fails on a collision)."""
    return lowercase_columns(raw(spark, data_dir, name))
