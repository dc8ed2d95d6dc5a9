"""The load job and what runs on the stored curated table: reports, checks, audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions import normalize
from caselens.jobs.common import CURRENT, PRIOR, raw
from caselens.operators import quality as Q
from caselens.plans import curate as X
from caselens.plans import preset as P
from caselens.plans import reports as R
from caselens.sources.tables import load_audit as audit_table
from caselens.sources.tables import read_table, sql_over_table as run_sql
from caselens.sources.workspace import lasting_location
from caselens.sources.parquet import table_path

log = logging.getLogger(__name__)


def curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table (not stored): typed, decoded, one row per key, normalised,
    hospitalised rows, sparse columns removed."""
    return X.curate(raw(spark, data_dir)).frame


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curated column: position, null count and share, and whether it is kept."""
    rows, _ = X.stage(X.curate_rows(raw(spark, data_dir)), "curated-rows")
    return X.sparse_report(rows)


def curated_location(spark: SparkSession, source: str) -> str:
    """Where the curated table of ``source`` is stored, in this and in later applications."""
    return lasting_location(spark, "curated", source)


def _load(spark: SparkSession, data_dir: str) -> X.LoadResult:
    source = table_path(data_dir, CURRENT)
    return X.run_etl(spark, source, curated_location(spark, source))


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored curated table of the current feed, loading it only when no table
    built from the feed's present files exists."""
    source = table_path(data_dir, CURRENT)
    return read_table(spark, X.ensure_loaded(spark, source, curated_location(spark, source)))


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the current feed, store it (replacing any earlier table) and return the
    audit of the stored table: rows, columns, bytes."""
    return _load(spark, data_dir).audit


REPORT_COLUMNS = ("classi_fin", "co_mun_res", "nu_idade_n", "tp_idade", "uti", "evolucao", *P.COMORBIDITIES)


def stored_reports(curated: DataFrame) -> DataFrame:
    """Both severity reports over a curated table, in one frame."""
    missing = [c for c in REPORT_COLUMNS if c not in curated.columns]
    if missing:
        raise KeyError(f"curated table lacks report columns (dropped as sparse?): {missing}")
    by_age = R.severity_by_age_band(curated).select(
        F.lit("consulta_1").alias("report"), F.col("grupo_risco").alias("grupo"),
        F.col("quantidade").alias("cases"), "taxa_uti", "taxa_obito")
    by_comorbidity = R.severity_by_comorbidity(curated).select(
        F.lit("consulta_2").alias("report"), F.col("n_comorbidades").alias("grupo"),
        F.col("total_casos").alias("cases"), "taxa_uti", F.col("taxa_letalidade").alias("taxa_obito"))
    return by_age.unionByName(by_comorbidity)


def reports_of(spark: SparkSession, target: str) -> DataFrame:
    """Both reports from the curated table stored at ``target``; fails when there is none."""
    return stored_reports(read_table(spark, target))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed unless the stored table was built from its present files, then answer
    both reports from that table."""
    source = table_path(data_dir, CURRENT)
    return reports_of(spark, X.ensure_loaded(spark, source, curated_location(spark, source)))


def quality_checks(curated: DataFrame) -> DataFrame:
    """The five post-load checks in one aggregate pass over a curated table."""
    books = P.CODE_BOOKS
    key = normalize(F.col(P.KEY))
    return Q.quality_suite(curated, {
        "unique_key": Q.surplus_keys(key),
        "key_not_null": Q.null_rows(F.col(P.KEY)),
        "hospital_true": Q.false_rows(F.col("hospital")),
        "evolucao_values": Q.distinct_outside(F.col("evolucao"), list(books["evolucao"].values())),
        "classi_fin_values": Q.distinct_outside(F.col("classi_fin"), list(books["classi_fin"].values())),
    })


def data_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load checks on the stored curated table (loaded first when no
    table built from the feed's present files exists)."""
    found = quality_checks(_stored(spark, data_dir))
    failed = [r[0] for r in found.collect() if r[1]]
    if failed:
        log.warning("data quality suite failed: %s", ", ".join(failed))
    return found


PUBLISHED = "nu_notific string, dt_notific date, co_mun_res string, uti boolean, evolucao string, classi_fin string"


def published_cases(spark: SparkSession, source: str) -> DataFrame:
    """Cases of the curated table that some application stored for ``source``; fails when
    none has. A column that the load dropped as sparse reads as NULL."""
    stored = read_table(spark, curated_location(spark, source))
    fields = [f.split() for f in PUBLISHED.split(", ")]
    return stored.select(*((F.col(n) if n in stored.columns else F.lit(None)).cast(t).alias(n) for n, t in fields))


def publish_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the curated table where later applications find it, and read its cases from there."""
    _load(spark, data_dir)
    return published_cases(spark, table_path(data_dir, CURRENT))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and stored bytes of the current feed as stored."""
    return audit_table(spark, table_path(data_dir, CURRENT))


def run_etl_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate both feeds, store them as one table partitioned by feed year, and
    return stored rows per year."""
    feeds = {P.CURRENT_YEAR: raw(spark, data_dir, CURRENT), P.PRIOR_YEAR: raw(spark, data_dir, PRIOR)}
    return X.load_years(feeds, lasting_location(spark, "curated-years", data_dir))


CASES_BY_STATE_QUERY = """
WITH cases AS (
    SELECT NU_NOTIFIC AS nu_notific,
           CLASSI_FIN AS classi_fin,
           EVOLUCAO AS evolucao,
           upper(btrim(SG_UF, :whitespace)) AS sg_uf
    FROM notifications
    WHERE HOSPITAL = :hospital
)
SELECT sg_uf,
       count(*) AS cases,
       count_if(evolucao = :death) AS deaths
FROM cases
WHERE classi_fin = :diagnosis
GROUP BY sg_uf
"""


def sql_over_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the raw feed as ``notifications`` and query it with a CTE and bound
    parameters: hospitalised COVID-19 rows and deaths per state of residence."""
    from caselens.functions.text import WHITESPACE
    return run_sql(spark, {"notifications": raw(spark, data_dir)}, CASES_BY_STATE_QUERY,
                   {"whitespace": WHITESPACE, "hospital": P.HOSPITAL_CODE,
                    "death": P.DEATH_CODE, "diagnosis": P.COVID_CODE})
