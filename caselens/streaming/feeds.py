"""Streaming versions of the feed jobs.

Sources are Parquet files arriving in a folder. Every job keeps its progress in a
checkpoint folder, so a restart after a stop resumes where it left off; outputs go
through :class:`caselens.streaming.sinks.BatchLog`, so a replayed micro-batch never
counts twice. No watermark is used: a row is accepted however late it arrives, at
the price of keeping one state entry per key (deduplication) or per group
(aggregates) in the fault-tolerant state store.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.functions import cap_bucket, count_true, decode, is_code, parse_date, strip_ws, week_start
from caselens.functions.cohort import safe_rate
from caselens.operators.cleaning import lowercase_columns
from caselens.operators.revisions import latest_per_key
from caselens.plans import preset as P
from caselens.streaming.sinks import BatchLog


#: Paces a backlog: files beyond it wait for the next micro-batch.
BYTES_PER_BATCH = 64 << 30


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if not max_files_per_trigger:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its outputs."""

    checkpoint: str
    output: str


def run_until_caught_up(df: DataFrame, paths: StreamPaths, handle: Callable[[DataFrame, int], None],
                        output_mode: str = "update") -> None:
    """Process everything available now, then stop. Rerunning with the same paths
    resumes from the checkpoint and processes only files that arrived since."""
    query = (df.writeStream.outputMode(output_mode)
             .option("checkpointLocation", paths.checkpoint)
             .foreachBatch(handle)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _maintained(groups: DataFrame, paths: StreamPaths, key: str, schema: str) -> DataFrame:
    """Take in everything that has arrived and return the current value of every group. Each
    logged row is its group's full aggregate, so the row of the newest batch wins."""

    def newest(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, key, "batch_id")

    log = BatchLog(paths.output, merge=newest)
    run_until_caught_up(groups, paths, log.write)
    return newest(log.read(groups.sparkSession, schema)).drop("batch_id")


# --- latest published version per key ------------------------------------------------

def latest_versions(stream: DataFrame) -> DataFrame:
    """Per raw key (NULL one key): the newest snapshot's outcome fields. The maximum
    of (snapshot_at, evolucao, classi_fin) is order-insensitive, so an older row
    arriving later never overwrites a newer one."""
    df = lowercase_columns(stream)
    return df.groupBy(P.KEY).agg(F.max(F.struct("snapshot_at", "evolucao", "classi_fin")).alias("v")) \
        .select(P.KEY, "v.snapshot_at", "v.evolucao", "v.classi_fin")


def upsert_revisions(stream: DataFrame, paths: StreamPaths) -> DataFrame:
    rows = _maintained(latest_versions(stream), paths, P.KEY,
                       "nu_notific string, snapshot_at timestamp, evolucao string, classi_fin string")
    return rows.select(P.KEY, "snapshot_at",
                       decode("evolucao", P.CODE_BOOKS["evolucao"]).alias("evolucao"),
                       decode("classi_fin", P.CODE_BOOKS["classi_fin"]).alias("classi_fin"))


# --- hospitalised cases, one row per key -----------------------------------------------

def first_arrival_cases(stream: DataFrame, columns: list[str]) -> DataFrame:
    """The first row that arrives for each raw key (later rows of a key are dropped,
    so a key never counts twice), restricted to hospitalised rows."""
    df = lowercase_columns(stream).select(P.KEY, "hospital", *columns)
    return df.dropDuplicates([P.KEY]).filter(F.col("hospital") == P.HOSPITAL_CODE)


def weekly_cases(stream: DataFrame) -> DataFrame:
    cases = first_arrival_cases(stream, ["classi_fin", "dt_sin_pri"])
    return cases.groupBy(week_start(parse_date("dt_sin_pri")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(is_code("classi_fin", P.COVID_CODE)).alias("covid_cases"))


def stream_weekly_cases(stream: DataFrame, paths: StreamPaths) -> DataFrame:
    return _maintained(weekly_cases(stream), paths, "week_start",
                       "week_start date, cases bigint, covid_cases bigint")


def comorbidity_counts(stream: DataFrame) -> DataFrame:
    cases = first_arrival_cases(stream, ["classi_fin", "uti", "evolucao", *P.COMORBIDITIES])
    covid = cases.filter(is_code("classi_fin", P.COVID_CODE))
    bucket = cap_bucket(count_true([is_code(c, P.FLAG_TRUE) for c in P.COMORBIDITIES]), P.COMORBIDITY_CAP)
    return covid.groupBy(bucket.alias("n_comorbidades")).agg(
        F.count(F.lit(1)).alias("total_casos"),
        F.count_if(is_code("uti", P.ICU_CODE)).alias("icu"),
        F.count_if(is_code("evolucao", P.DEATH_CODE)).alias("deaths"))


def stream_severity_by_comorbidity(stream: DataFrame, paths: StreamPaths) -> DataFrame:
    counts = _maintained(comorbidity_counts(stream), paths, "n_comorbidades",
                         "n_comorbidades string, total_casos bigint, icu bigint, deaths bigint")
    return counts.select("n_comorbidades", "total_casos",
                         safe_rate("icu", "total_casos").alias("taxa_uti"),
                         safe_rate("deaths", "total_casos").alias("taxa_letalidade")).orderBy("n_comorbidades")


# --- quarantine of unusable rows ------------------------------------------------------

def bad_row_reason(key: Column, notified: Column, notified_type: T.DataType | None = None) -> Column:
    """'key' when the key is NULL or blank, else 'date' when the notification date
    does not read as a date, else NULL (the row is usable)."""
    blank_key = key.isNull() | (strip_ws(key) == "")
    return F.when(blank_key, F.lit("key")).when(parse_date(notified, notified_type).isNull(), F.lit("date"))


def quarantine_bad_rows(stream: DataFrame, accepted: str, quarantined: str, checkpoint: str) -> None:
    """Route every arriving row to exactly one of two logs: accepted rows unchanged,
    bad rows with their reason."""
    ok_log, bad_log = BatchLog(accepted, segment_every=None), BatchLog(quarantined)
    names = {c.lower(): c for c in stream.columns}
    types = {f.name.lower(): f.dataType for f in stream.schema.fields}
    reason = "__reason"

    def handle(batch: DataFrame, batch_id: int) -> None:
        key, notified = (F.col(names[c]) for c in (P.KEY, "dt_notific"))
        tagged = batch.withColumn(reason, bad_row_reason(key, notified, types["dt_notific"]))
        # The files are read once for each log: decoded rows take many times their size to keep.
        ok_log.write(tagged.filter(F.col(reason).isNull()).drop(reason), batch_id)
        bad_log.write(tagged.filter(F.col(reason).isNotNull()).select(
            key.alias(P.KEY), notified.alias("dt_notific"), F.col(reason).alias("reason")), batch_id)

    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()


def read_quarantine(spark: SparkSession, quarantined: str) -> DataFrame:
    return BatchLog(quarantined).read(spark, "nu_notific string, dt_notific string, reason string").drop("batch_id")
