"""Reading input tables and staging intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.sources.parquet import table_path
from caselens.sources.workspace import new_location


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there: later steps neither
    repeat its work nor depend on executors that held its shuffle files."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """Tells apart rows that share an id but hold different texts."""
    return F.hash(F.coalesce(F.col(text), F.lit(""))).cast("long")


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df``, to be sent to all tasks of a join if it has no more than ``rows`` rows. Only for
    staged tables of rows with a known small size."""
    return F.broadcast(df) if df.count() <= rows else df
