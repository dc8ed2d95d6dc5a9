"""Jobs that follow the weekly snapshots: the history of every notification, and the weekly
renewal of the published table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions import normalize
from caselens.jobs.common import CURRENT, REVISIONS, lowered
from caselens.jobs.etl import REPORT_COLUMNS, quality_checks, stored_reports
from caselens.operators.dedup import split_repeated
from caselens.operators.quality import enforce
from caselens.operators.revisions import latest_per_key
from caselens.plans import curate as X
from caselens.plans import preset as P
from caselens.plans.history import extend_history, published_states, read_history
from caselens.sources.parquet import table_path
from caselens.sources.tables import read_table, replace_table
from caselens.sources.workspace import lasting_location, new_location

#: The reports' columns stay in the published table, however empty they are.
PUBLISHED = replace(X.PRESET, protected=(*P.PROTECTED, *REPORT_COLUMNS), one_row_per_key=True)


def notification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store what the feed and then its snapshots said of each notification, as periods in which
    it was valid, and read them."""
    target = new_location(spark, "notification-history")
    extend_history(published_states(lowered(spark, data_dir)), target)
    extend_history(published_states(lowered(spark, data_dir, REVISIONS)), target)
    return read_history(spark, target)


def refresh(feed: DataFrame, snapshots: DataFrame, target: str, quarantine: str) -> None:
    """Replace the table at ``target`` by the latest state of every notification, and that at
    ``quarantine`` by the rows without a usable number. If a quality check fails, the earlier
    table stays and the error is raised."""
    rows = feed.unionByName(snapshots, allowMissingColumns=True).withColumn(P.KEY, normalize(P.KEY))
    usable = F.coalesce(F.col(P.KEY) != "", F.lit(False))
    replace_table(rows.filter(~usable), quarantine)
    ties = [c for c in ("dt_digita", "dt_encerra", *REPORT_COLUMNS, "hospital") if c in rows.columns]
    single, repeated = split_repeated(rows.filter(usable), [P.KEY])
    latest = single.union(latest_per_key(repeated, P.KEY, "snapshot_at", ties))
    X.load(latest.drop("snapshot_at"), target, PUBLISHED, lambda curated: enforce(quality_checks(curated)))


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the published table up to date with all snapshots and answer both reports from it."""
    target, quarantine = (lasting_location(spark, name, table_path(data_dir, CURRENT))
                          for name in ("weekly-table", "weekly-quarantine"))
    refresh(lowered(spark, data_dir), lowered(spark, data_dir, REVISIONS), target, quarantine)
    return stored_reports(read_table(spark, target))
