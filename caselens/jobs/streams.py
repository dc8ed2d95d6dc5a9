"""Streaming jobs over the feeds: each streams a table's files through to the end,
with progress and outputs in the shared workspace, and returns the final result. A job that
is given the ``progress`` folder of an earlier run goes on where that one stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caselens.jobs.common import CURRENT, REVISIONS, raw
from caselens.sources.parquet import table_path
from caselens.sources.tables import is_folder
from caselens.sources.workspace import new_location
from caselens.streaming import feeds as ST


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The files of a table, which is a folder of them or a single one."""
    schema, path = raw(spark, data_dir, name).schema, table_path(data_dir, name)
    if is_folder(spark, path):
        return ST.file_stream(spark, path, schema)
    return ST.file_stream(spark, data_dir, schema, pattern=f"{name}.parquet")


def _paths(spark: SparkSession, name: str, progress: str | None) -> ST.StreamPaths:
    """Where a job keeps progress and output: ``progress``, to resume there, or a new place."""
    base = progress or new_location(spark, name)
    return ST.StreamPaths(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def stream_upsert_revisions(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Each notification's latest published version, maintained as snapshots arrive."""
    return ST.upsert_revisions(_stream(spark, data_dir, REVISIONS), _paths(spark, "stream-upsert", progress))


def stream_weekly_cases(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Weekly hospitalised and COVID-19 cases by week of onset, as the feed arrives."""
    return ST.stream_weekly_cases(_stream(spark, data_dir, CURRENT), _paths(spark, "stream-weekly", progress))


def stream_severity_by_comorbidity(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """The comorbidity severity report kept current as the feed arrives."""
    return ST.stream_severity_by_comorbidity(_stream(spark, data_dir, CURRENT),
                                             _paths(spark, "stream-comorbidity", progress))


def stream_quarantine_bad_rows(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Rows without a usable key or notification date, split from the accepted rows."""
    base = progress or new_location(spark, "stream-quarantine")
    ST.quarantine_bad_rows(_stream(spark, data_dir, CURRENT), f"{base}/accepted", f"{base}/quarantine",
                           f"{base}/checkpoint")
    return ST.read_quarantine(spark, f"{base}/quarantine")


# --- SQL statement of the same result -------------------------------------------------

STREAM_UPSERT_REVISIONS_SQL = (
    "SELECT nu_notific AS nu_notific, CAST(snapshot_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS snapshot_at, "
    "CASE evolucao WHEN '1' THEN 'Cura' WHEN '2' THEN 'Óbito' WHEN '3' THEN 'Óbito por outras causas' END "
    "AS evolucao, "
    "CASE classi_fin WHEN '1' THEN 'SRAG por influenza' WHEN '2' THEN 'SRAG por outro vírus respiratório' "
    "WHEN '3' THEN 'SRAG por outro agente etiológico' WHEN '4' THEN 'SRAG não especificado' "
    "WHEN '5' THEN 'SRAG por covid-19' END AS classi_fin "
    "FROM notification_revisions QUALIFY row_number() OVER (PARTITION BY nu_notific "
    "ORDER BY snapshot_at DESC, evolucao DESC NULLS LAST, classi_fin DESC NULLS LAST) = 1")
