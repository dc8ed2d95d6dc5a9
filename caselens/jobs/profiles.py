"""Data-quality checks, profiles and group summaries of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions import decode_flag, is_code, parse_date, strip_ws
from caselens.jobs import sql as S
from caselens.jobs.common import CURRENT, MUNICIPALITIES, PRIOR, REVISIONS, lowered, raw
from caselens.operators import quality as Q
from caselens.operators.aggregates import group_count, group_rates
from caselens.operators.cleaning import select_columns
from caselens.operators.dedup import split_repeated
from caselens.operators.profiling import null_profile, null_share_by_group, sparse_decisions
from caselens.plans import preset as P


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows among non-NULL raw keys (compared exactly)."""
    return Q.check_unique(lowered(spark, data_dir), P.KEY)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a NULL key."""
    return Q.check_not_null(lowered(spark, data_dir), P.KEY)


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where 'hospitalised is true' fails, ignoring and counting unknowns."""
    df = lowered(spark, data_dir)
    return Q.check_predicate(df, "hospital_true", decode_flag("hospital"))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL outcome and diagnosis codes outside their code books."""
    return Q.check_accepted_values(lowered(spark, data_dir), P.ACCEPTED_CODES)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by two or more raw rows, with how many distinct whole rows they hold.

    Repeated keys are found first, so only their rows, a small part of the feed, are
    grouped as a whole (every column, NULL equal to NULL).
    """
    df = lowered(spark, data_dir)
    repeated = df.filter(F.col(P.KEY).isNotNull()).groupBy(P.KEY).count().filter("count > 1").select(P.KEY)
    df = df.join(repeated, P.KEY, "left_semi")
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy(P.KEY).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw feed: rows, distinct whole rows and the surplus of exact repeats. Only rows that
    may repeat are compared as a whole (every column, NULL equal to NULL)."""
    parts = []
    for name in (CURRENT, PRIOR, REVISIONS):
        df = raw(spark, data_dir, name)
        _, repeated = split_repeated(df, df.columns)
        per_row = repeated.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
        surplus = per_row.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus"))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).crossJoin(surplus)
                     .select(F.lit(name).alias("table_name"), "rows",
                             (F.col("rows") - F.col("surplus")).alias("distinct_rows"), "surplus"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flag column and raw spelling (NULL included): rows and what it decodes to."""
    df = lowered(spark, data_dir)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                        for c in P.FLAGS])
    long = df.select(F.inline(entries))
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("decoded", decode_flag("value")))


def unparseable_dates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date column: non-NULL raw values and how many of them do not read as dates."""
    df = lowered(spark, data_dir)
    dates = select_columns(df, prefixes=P.DATE_PREFIXES)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(dates):
        aggs.append(F.count(c).alias(f"n{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & parse_date(c, types[c]).isNull()).alias(f"u{i}"))
    stats = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null"),
                                 F.col(f"u{i}").alias("unparsed")) for i, c in enumerate(dates)])
    return stats.select(F.inline(entries))


def unknown_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed residence codes absent from the municipality list, with raw row counts.
    Codes are counted first (partial aggregation), so the anti-join sees one row per code."""
    codes = (lowered(spark, data_dir).select(strip_ws("co_mun_res").alias("co_mun_res"))
             .filter(F.col("co_mun_res").isNotNull())
             .groupBy("co_mun_res").agg(F.count(F.lit(1)).alias("rows")))
    known = raw(spark, data_dir, MUNICIPALITIES).select(F.col("CO_MUNICIPIO").alias("co_mun_res"))
    return codes.join(known, "co_mun_res", "left_anti")


def null_profile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column (names lowercased): NULL count, row count and NULL percentage."""
    return null_profile(lowered(spark, data_dir)).drop("position")


def drop_sparse_columns_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: position, null share and whether the 70% rule (with six protected
    flags) keeps it."""
    profile = sparse_decisions(null_profile(lowered(spark, data_dir)), P.NULL_THRESHOLD, P.PROTECTED)
    return profile.select("column_name", "position", "null_pct", "kept")


REPORT_FIELDS = ("nu_idade_n", "tp_idade", "uti", "evolucao", "classi_fin", "co_mun_res")


def null_profile_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per residence state (trimmed, uppercased): rows and NULL share of report fields."""
    df = lowered(spark, data_dir)
    return null_share_by_group(df, [F.upper(strip_ws("sg_uf")).alias("sg_uf")], REPORT_FIELDS)


def group_count_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per notifying state code exactly as stored."""
    return group_count(lowered(spark, data_dir), ["sg_uf_not"])


def group_rates_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per notifying state code: rows, ICU share and death share."""
    df = lowered(spark, data_dir)
    return group_rates(df, ["sg_uf_not"], {"icu_rate": is_code("uti", P.ICU_CODE),
                                          "death_rate": is_code("evolucao", P.DEATH_CODE)})


# --- SQL statements of the same results -------------------------------------------

CHECK_UNIQUE_SQL = ("SELECT 'nu_notific' AS column_name, "
                    "CAST(count(nu_notific) - count(DISTINCT nu_notific) AS BIGINT) AS violations "
                    "FROM notifications")

CHECK_NOT_NULL_SQL = ("SELECT 'nu_notific' AS column_name, "
                      "CAST(count(*) FILTER (WHERE nu_notific IS NULL) AS BIGINT) AS violations "
                      "FROM notifications")

CHECK_PREDICATE_SQL = ("SELECT 'hospital_true' AS check_name, "
                       "CAST(count(*) FILTER (WHERE hospital = '2') AS BIGINT) AS violations, "
                       "CAST(count(*) FILTER (WHERE hospital IS DISTINCT FROM '1') AS BIGINT) "
                       "AS violations_with_null FROM notifications")

CHECK_ACCEPTED_VALUES_SQL = (
    "SELECT 'evolucao' AS column_name, evolucao AS value, count(*) AS rows FROM notifications "
    "WHERE evolucao IS NOT NULL AND evolucao NOT IN ('1', '2', '3', '9') GROUP BY evolucao "
    "UNION ALL "
    "SELECT 'classi_fin', classi_fin, count(*) FROM notifications "
    "WHERE classi_fin IS NOT NULL AND classi_fin NOT IN ('1', '2', '3', '4', '5') GROUP BY classi_fin")

DUPLICATE_KEY_REPORT_SQL = (
    "SELECT nu_notific AS nu_notific, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(DISTINCT n) AS BIGINT) AS distinct_rows "
    "FROM (SELECT nu_notific, n FROM notifications AS n) "
    "WHERE nu_notific IS NOT NULL GROUP BY nu_notific HAVING count(*) >= 2")

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS surplus FROM {t}"
    for t in (CURRENT, PRIOR, REVISIONS))

CODE_DISTRIBUTION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows, "
    f"{S.flag(c)} AS decoded FROM notifications GROUP BY {c}" for c in P.FLAGS)

_DATES = ("dt_notific", "dt_sin_pri", "dt_nasc", "dt_ut_dose", "dt_vac_mae", "dt_antivir",
          "dt_interna", "dt_entuti", "dt_saiduti", "dt_raiox", "dt_coleta", "dt_pcr",
          "dt_evoluca", "dt_encerra", "dt_digita", "dose_1_cov", "dose_2_cov", "dose_ref",
          "dos_re_bi")

UNPARSEABLE_DATES_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND ({S.read_date(c)}) IS NULL) AS BIGINT) "
    f"AS unparsed FROM notifications" for c in _DATES)

UNKNOWN_MUNICIPALITY_CODES_SQL = (
    f"SELECT {S.strip('co_mun_res')} AS co_mun_res, CAST(count(*) AS BIGINT) AS rows "
    f"FROM notifications WHERE co_mun_res IS NOT NULL AND {S.strip('co_mun_res')} NOT IN "
    f"(SELECT co_municipio FROM municipalities) GROUP BY 1")

NULL_PROFILE_SQL = (
    "SELECT lower(column_name) AS column_name, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_count, "
    "CAST(count(*) AS BIGINT) AS row_count, "
    "100.0 * count(*) FILTER (WHERE v IS NULL) / count(*) AS null_pct "
    "FROM notifications UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))) "
    "GROUP BY column_name")

NULL_PROFILE_BY_STATE_SQL = (
    f"SELECT upper({S.strip('sg_uf')}) AS sg_uf, CAST(count(*) AS BIGINT) AS rows, "
    + ", ".join(f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct_null_{c}"
                for c in REPORT_FIELDS)
    + " FROM notifications GROUP BY 1")

GROUP_COUNT_SQL = "SELECT sg_uf_not AS sg_uf_not, CAST(count(*) AS BIGINT) AS rows FROM notifications GROUP BY sg_uf_not"

GROUP_RATES_SQL = (
    "SELECT sg_uf_not AS sg_uf_not, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE uti = '1') AS DOUBLE) / count(*) AS icu_rate, "
    "CAST(count(*) FILTER (WHERE evolucao = '2') AS DOUBLE) / count(*) AS death_rate "
    "FROM notifications GROUP BY sg_uf_not")

DROP_SPARSE_COLUMNS_SQL = (
    "WITH d AS (SELECT lower(column_name) AS column_name, CAST(row_number() OVER () AS INTEGER) AS position "
    "FROM (DESCRIBE notifications)), "
    "p AS (SELECT lower(column_name) AS column_name, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) AS n "
    "FROM notifications UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))) GROUP BY 1) "
    "SELECT d.column_name, d.position, 100.0 * p.nulls / p.n AS null_pct, "
    "(p.nulls * 100 <= 70 * p.n OR d.column_name IN "
    "('puerpera', 'hematologi', 'sind_down', 'hepatica', 'renal', 'obesidade')) AS kept "
    "FROM d JOIN p USING (column_name)")
