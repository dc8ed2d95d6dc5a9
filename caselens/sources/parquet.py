"""Parquet scans and schema discovery.

Schemas come from the Parquet footers; building a schema report reads no rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.operators.cleaning import lowercase_names

SCHEMA_COLUMNS = "table_name string, position int, column_name string, data_type string"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<name>.parquet`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Lazy scan with the schema discovered from the files."""
    return spark.read.parquet(path)


def schema_rows(name: str, df: DataFrame) -> list[tuple]:
    return [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def schema_table(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per stored column of each frame: table_name, position (1-based),
    column_name as stored, data_type as Spark's simple type name."""
    rows = [r for name, df in frames.items() for r in schema_rows(name, df)]
    return spark.createDataFrame(rows, SCHEMA_COLUMNS)


def lowercase_report(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per stored column: table_name, position, source_name, column_name
    (lowercased). Fails when two names of one table collide once lowercased."""
    rows = []
    for name, df in frames.items():
        lowered = lowercase_names(df.columns)
        rows += [(name, i + 1, src, low) for i, (src, low) in enumerate(zip(df.columns, lowered))]
    return spark.createDataFrame(rows, "table_name string, position int, source_name string, column_name string")


def schema_drift(spark: SparkSession, current: DataFrame, prior: DataFrame) -> DataFrame:
    """Compare two schemas by lowercased column name: current_type, prior_type and
    status 'same', 'type_changed', 'current_only' or 'prior_only'."""
    def types(df):
        return spark.createDataFrame(
            [(f.name.lower(), f.dataType.simpleString()) for f in df.schema.fields],
            "column_name string, data_type string")
    cur = types(current).withColumnRenamed("data_type", "current_type")
    pri = types(prior).withColumnRenamed("data_type", "prior_type")
    both = cur.join(pri, "column_name", "full_outer")
    status = (F.when(F.col("prior_type").isNull(), "current_only")
              .when(F.col("current_type").isNull(), "prior_only")
              .when(F.col("current_type") == F.col("prior_type"), "same")
              .otherwise("type_changed"))
    return both.select("column_name", "current_type", "prior_type", status.alias("status"))
