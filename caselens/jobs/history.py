"""Jobs across feeds and snapshots: schemas, year union, revisions, ICU census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.functions import decode, decode_flag, is_code, parse_date, strip_ws, utc_date
from caselens.jobs import sql as S
from caselens.jobs.common import CURRENT, PRIOR, REVISIONS, lowered, raw
from caselens.operators.census import daily_census, daily_census_by
from caselens.operators.cleaning import select_columns as columns_by
from caselens.operators.revisions import changed_values, latest_per_key
from caselens.plans import preset as P
from caselens.plans.cases import hospitalised
from caselens.plans.years import combine_years as combine
from caselens.sources.parquet import lowercase_report, schema_drift, schema_table
from caselens.sources.tables import read_table, replace_table
from caselens.sources.workspace import lasting_location


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored schemas of both raw feeds (from the file footers; no rows are read)."""
    return schema_table(spark, {CURRENT: raw(spark, data_dir, CURRENT), PRIOR: raw(spark, data_dir, PRIOR)})


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and lowercased names of both feeds; fails on a collision."""
    return lowercase_report(spark, {CURRENT: raw(spark, data_dir, CURRENT), PRIOR: raw(spark, data_dir, PRIOR)})


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date columns (dt_, dose_, dos_) and categorical columns (sg_, fab_) of the feed."""
    df = lowered(spark, data_dir)
    pos = {c: i + 1 for i, c in enumerate(df.columns)}
    rows = [(c, "date", pos[c]) for c in columns_by(df, prefixes=P.DATE_PREFIXES)]
    rows += [(c, "categorical", pos[c]) for c in columns_by(df, prefixes=P.CATEGORY_PREFIXES)]
    return spark.createDataFrame(rows, "column_name string, selector string, position int")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column comparison of the two feeds' schemas, ignoring name case."""
    return schema_drift(spark, raw(spark, data_dir, CURRENT), raw(spark, data_dir, PRIOR))


def combine_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds in one harmonised layout, one row per raw row."""
    return combine({P.CURRENT_YEAR: raw(spark, data_dir, CURRENT), P.PRIOR_YEAR: raw(spark, data_dir, PRIOR)})


def _decoded(df: DataFrame) -> list:
    return [decode("evolucao", P.CODE_BOOKS["evolucao"]).alias("evolucao"),
            decode("classi_fin", P.CODE_BOOKS["classi_fin"]).alias("classi_fin")]


def merge_revisions(feed: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each key's latest published version: feed rows (no snapshot) rank below every
    snapshot row; outcome fields decoded."""
    cols = ["hospital", "evolucao", "classi_fin"]
    base = feed.select(P.KEY, F.lit(None).cast("timestamp").alias("snapshot_at"), *cols)
    snaps = revisions.select(P.KEY, "snapshot_at", *cols)
    latest = latest_per_key(base.unionByName(snaps), P.KEY, "snapshot_at", cols)
    return latest.select(P.KEY, "snapshot_at", decode_flag("hospital").alias("hospital"), *_decoded(latest))


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshots into the feed, store the merged table (replacing the previous
    version) and return it as stored."""
    merged = merge_revisions(lowered(spark, data_dir, CURRENT), lowered(spark, data_dir, REVISIONS))
    target = lasting_location(spark, "merged-notifications", data_dir)
    replace_table(merged, target)
    return read_table(spark, target)


def revision_outcome_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose outcome code in the latest snapshot differs from the feed's."""
    feed = lowered(spark, data_dir, CURRENT).select(P.KEY, "evolucao").filter(F.col(P.KEY).isNotNull())
    before = latest_per_key(feed.withColumn("v", F.lit(0)), P.KEY, "v", ["evolucao"]).drop("v")
    snaps = lowered(spark, data_dir, REVISIONS).select(P.KEY, "snapshot_at", "evolucao").filter(
        F.col(P.KEY).isNotNull())
    after = latest_per_key(snaps, P.KEY, "snapshot_at", ["evolucao"])
    return changed_values(before, after, P.KEY, "evolucao").select(
        P.KEY, "evolucao_before", "evolucao_after", "snapshot_at")


def late_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows per snapshot and whole weeks between notification and snapshot."""
    df = lowered(spark, data_dir, REVISIONS)
    lag = F.floor(F.datediff(utc_date("snapshot_at"), parse_date("dt_notific")) / 7).cast("int")
    return df.groupBy("snapshot_at", lag.alias("lag_weeks")).agg(F.count(F.lit(1)).alias("rows"))


def _icu_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """start, end and sg_uf of stays in intensive care; an unreadable or early exit ends the
    stay on its first day."""
    cases = hospitalised(raw(spark, data_dir), ("uti", "dt_entuti", "dt_saiduti", "sg_uf"))
    stays = cases.filter(F.col("uti") == P.ICU_CODE).select(
        parse_date("dt_entuti").alias("start"), parse_date("dt_saiduti").alias("exit"), "sg_uf")
    return stays.filter(F.col("start").isNotNull()).select("start", F.when(
        F.col("exit") >= F.col("start"), F.col("exit")).otherwise(F.col("start")).alias("end"), "sg_uf")


def icu_census_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitalised cases in intensive care on each calendar day."""
    return daily_census(_icu_stays(spark, data_dir), day="day", count="in_icu")


def icu_occupancy_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitalised cases in intensive care on each calendar day per state of residence."""
    stays = _icu_stays(spark, data_dir).withColumn("sg_uf", F.upper(strip_ws("sg_uf")))
    return daily_census_by(stays, "sg_uf", count="in_icu")


def report_history_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """National COVID-19 severity as it stood at each snapshot; a NULL snapshot is the feed
    before any. A row adds to the counts at its own snapshot and takes itself away at the
    snapshot that replaces it, so only changes are summed, not the whole state each time."""
    columns = ["hospital", "classi_fin", "uti", "evolucao"]
    feed = lowered(spark, data_dir, CURRENT).select(P.KEY, F.lit(None).cast("timestamp").alias("snapshot_at"), *columns)
    rows = feed.unionByName(lowered(spark, data_dir, REVISIONS).select(P.KEY, "snapshot_at", *columns))
    versions = rows.groupBy(P.KEY, "snapshot_at").agg(F.max(F.struct(*columns)).alias("v"))
    following = F.lead("snapshot_at").over(Window.partitionBy(P.KEY).orderBy(F.asc_nulls_first("snapshot_at")))
    cases = versions.select("snapshot_at", following.alias("until"), "v.*").filter(
        is_code("hospital", P.HOSPITAL_CODE) & is_code("classi_fin", P.COVID_CODE))
    closed = F.coalesce(F.col("evolucao").isin("1", "2", "3"), F.lit(False))
    counts = {"total_casos": F.lit(1), "em_aberto": (~closed).cast("int"), "icu": is_code("uti", P.ICU_CODE).cast("int"),
              "deaths": is_code("evolucao", P.DEATH_CODE).cast("int")}
    begun = cases.select("snapshot_at", *(c.alias(n) for n, c in counts.items()))
    ended = cases.filter(F.col("until").isNotNull()).select(
        F.col("until").alias("snapshot_at"), *((-c).alias(n) for n, c in counts.items()))
    instants = rows.select("snapshot_at", *(F.lit(0).alias(n) for n in counts))
    first = spark.range(1).select(F.lit(None).cast("timestamp").alias("snapshot_at"), *(F.lit(0).alias(n) for n in counts))
    changes = begun.union(ended).union(instants).union(first).groupBy("snapshot_at").agg(
        *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counts))
    so_far = Window.orderBy(F.asc_nulls_first("snapshot_at")).rowsBetween(Window.unboundedPreceding, 0)
    state = changes.select("snapshot_at", *(F.sum(n).over(so_far).alias(n) for n in counts))
    return state.select("snapshot_at", "total_casos", "em_aberto", F.try_divide("icu", "total_casos").alias("taxa_uti"),
                        F.try_divide("deaths", "total_casos").alias("taxa_letalidade"))


# --- SQL statements of the same results -------------------------------------------

_UTC = "CAST(snapshot_at AT TIME ZONE 'UTC' AS TIMESTAMP)"

_DEC = (f"{S.decode('evolucao', P.CODE_BOOKS['evolucao'])} AS evolucao, "
        f"{S.decode('classi_fin', P.CODE_BOOKS['classi_fin'])} AS classi_fin")

UPSERT_REVISIONS_SQL = (
    f"SELECT nu_notific AS nu_notific, {_UTC} AS snapshot_at, {S.flag('hospital')} AS hospital, {_DEC} FROM ("
    f"SELECT nu_notific, CAST(NULL AS TIMESTAMPTZ) AS snapshot_at, hospital, evolucao, classi_fin FROM notifications "
    f"UNION ALL SELECT nu_notific, snapshot_at, hospital, evolucao, classi_fin FROM notification_revisions) "
    f"QUALIFY row_number() OVER (PARTITION BY nu_notific ORDER BY snapshot_at DESC NULLS LAST, "
    f"hospital NULLS FIRST, evolucao NULLS FIRST, classi_fin NULLS FIRST) = 1")

REVISION_OUTCOME_CHANGES_SQL = (
    "WITH b AS (SELECT nu_notific, evolucao AS evolucao_before FROM notifications "
    "WHERE nu_notific IS NOT NULL QUALIFY row_number() OVER (PARTITION BY nu_notific "
    "ORDER BY evolucao NULLS FIRST) = 1), "
    "a AS (SELECT nu_notific, snapshot_at, evolucao AS evolucao_after FROM notification_revisions "
    "WHERE nu_notific IS NOT NULL QUALIFY row_number() OVER (PARTITION BY nu_notific "
    "ORDER BY snapshot_at DESC, evolucao NULLS FIRST) = 1) "
    f"SELECT b.nu_notific AS nu_notific, evolucao_before, evolucao_after, {_UTC} AS snapshot_at FROM b JOIN a USING (nu_notific) "
    "WHERE evolucao_before IS DISTINCT FROM evolucao_after")

LATE_REVISION_REPORT_SQL = (
    f"SELECT {_UTC} AS snapshot_at, CAST(floor((CAST(snapshot_at AT TIME ZONE 'UTC' AS DATE) - "
    f"({S.read_date('dt_notific')})) / 7) AS INTEGER) AS lag_weeks, CAST(count(*) AS BIGINT) AS rows "
    f"FROM notification_revisions GROUP BY 1, 2")

ICU_CENSUS_BY_DAY_SQL = (
    f"WITH c AS ({S.hospitalised(('uti', 'dt_entuti', 'dt_saiduti'))}), "
    f"s AS (SELECT {S.read_date('dt_entuti')} AS s, {S.read_date('dt_saiduti')} AS e FROM c WHERE uti = '1'), "
    f"v AS (SELECT s, CASE WHEN e >= s THEN e ELSE s END AS e FROM s WHERE s IS NOT NULL) "
    f"SELECT CAST(d AS DATE) AS day, CAST(count(*) AS BIGINT) AS in_icu "
    f"FROM v, LATERAL unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d) GROUP BY 1")

_TYPE = ("CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' "
         "WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END")


def _described(table: str) -> str:
    return (f"SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name, {_TYPE} AS data_type "
            f"FROM (DESCRIBE {table})")


SCAN_PARQUET_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, position, column_name, data_type FROM ({_described(t)})"
    for t in (CURRENT, PRIOR))

LOWERCASE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, position, column_name AS source_name, lower(column_name) AS column_name "
    f"FROM ({_described(t)})" for t in (CURRENT, PRIOR))

SELECT_COLUMNS_SQL = (
    f"SELECT lower(column_name) AS column_name, CASE WHEN regexp_matches(lower(column_name), '^(dt_|dose_|dos_)') "
    f"THEN 'date' ELSE 'categorical' END AS selector, position FROM ({_described(CURRENT)}) "
    f"WHERE regexp_matches(lower(column_name), '^(dt_|dose_|dos_|sg_|fab_)')")

SCHEMA_DRIFT_REPORT_SQL = (
    f"SELECT coalesce(c.n, p.n) AS column_name, c.data_type AS current_type, p.data_type AS prior_type, "
    f"CASE WHEN p.n IS NULL THEN 'current_only' WHEN c.n IS NULL THEN 'prior_only' "
    f"WHEN c.data_type = p.data_type THEN 'same' ELSE 'type_changed' END AS status "
    f"FROM (SELECT lower(column_name) AS n, data_type FROM ({_described(CURRENT)})) AS c "
    f"FULL OUTER JOIN (SELECT lower(column_name) AS n, data_type FROM ({_described(PRIOR)})) AS p ON c.n = p.n")

COMBINE_YEARS_SQL = (
    f"SELECT 2024 AS feed_year, nu_notific AS nu_notific, {S.read_date('dt_notific')} AS dt_notific, "
    f"{S.read_int('nu_idade_n')} AS nu_idade_n, {S.read_double('obes_imc')} AS obes_imc, "
    f"{S.flag('hospital')} AS hospital, classi_fin AS classi_fin, evolucao AS evolucao FROM notifications "
    f"UNION ALL "
    f"SELECT 2023, CAST(nu_notific AS VARCHAR), {S.read_date('dt_notific')}, nu_idade_n, obes_imc, "
    f"{S.flag('hospital')}, classi_fin, evolucao FROM notifications_prior")
