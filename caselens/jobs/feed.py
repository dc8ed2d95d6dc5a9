"""Row-level jobs over the raw current-year feed: typed readings, decodings, filters
and derived columns, one output row per raw row (repeats kept) unless stated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caselens.functions import age_band, cap_bucket, count_true, is_code, normalize, strip_ws
from caselens.jobs import sql as S
from caselens.jobs.common import lowered
from caselens.operators import cleaning as C
from caselens.plans import preset as P
from caselens.plans.cases import one_row_per_key


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date-like text column (dt_, dose_, dos_ prefixes) read as a date."""
    df = lowered(spark, data_dir)
    dates = C.select_columns(df, prefixes=P.DATE_PREFIXES)
    return C.parse_dates(df.select(P.KEY, *dates), dates)


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age value read as a 32-bit integer."""
    return C.cast_integers(lowered(spark, data_dir).select(P.KEY, "nu_idade_n"), ["nu_idade_n"])


def cast_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body-mass index read as a double."""
    return C.cast_floats(lowered(spark, data_dir).select(P.KEY, "obes_imc"), ["obes_imc"])


def decode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 yes/no flags as booleans."""
    return C.decode_flags(lowered(spark, data_dir).select(P.KEY, *P.FLAGS), P.FLAGS)


def mark_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text normalised except categorical columns (sg_, fab_), which stay verbatim."""
    cols = ["sg_uf_not", "sg_uf", "fab_cov_1", "fab_cov_2", "fab_covref"]
    df = lowered(spark, data_dir).select(P.KEY, *cols)
    return C.normalize_text(C.mark_categories(df, prefixes=P.CATEGORY_PREFIXES))


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five coded columns replaced by their labels."""
    books = P.CODE_BOOKS
    return C.decode_codes(lowered(spark, data_dir).select(P.KEY, *books), books)


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose hospital flag decodes to true."""
    df = C.decode_flags(lowered(spark, data_dir).select(P.KEY, "hospital"), ["hospital"])
    return C.filter_flag(df, "hospital")


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """COVID-19 rows (code '5') of residents of the city (code trimmed)."""
    df = lowered(spark, data_dir).select(P.KEY, "classi_fin", strip_ws("co_mun_res").alias("co_mun_res"))
    return C.filter_cohort(df, {"classi_fin": P.COVID_CODE, "co_mun_res": P.CITY_CODE}).select(
        P.KEY, "co_mun_res")


DEDUPLICATE_COLUMNS = ("hospital", "evolucao", "classi_fin", "dt_digita")


def deduplicate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole row per raw key, the one typed in last (columns as stored)."""
    return one_row_per_key(lowered(spark, data_dir), DEDUPLICATE_COLUMNS)


def age_band_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its age, unit and age band."""
    df = lowered(spark, data_dir)
    df = C.cast_integers(df.select(P.KEY, "nu_idade_n", normalize("tp_idade").alias("tp_idade")),
                         ["nu_idade_n"])
    return df.withColumn("grupo_risco", age_band("nu_idade_n", "tp_idade"))


def count_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw row, how many of the ten comorbidities are exactly '1'."""
    df = lowered(spark, data_dir)
    return df.select(P.KEY, count_true([is_code(c, P.FLAG_TRUE) for c in P.COMORBIDITIES])
                     .alias("total_comorbidades"))


def cap_bucket_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comorbidity count and its bucket '0', '1', '2' or '3+'."""
    return count_flags(spark, data_dir).withColumn(
        "n_comorbidades", cap_bucket("total_comorbidades", P.COMORBIDITY_CAP))


# --- SQL statements of the same results -------------------------------------------

_DATES = ("dt_notific", "dt_sin_pri", "dt_nasc", "dt_ut_dose", "dt_vac_mae", "dt_antivir",
          "dt_interna", "dt_entuti", "dt_saiduti", "dt_raiox", "dt_coleta", "dt_pcr",
          "dt_evoluca", "dt_encerra", "dt_digita", "dose_1_cov", "dose_2_cov", "dose_ref",
          "dos_re_bi")

PARSE_DATES_SQL = ("SELECT nu_notific AS nu_notific, "
                   + ", ".join(f"{S.read_date(c)} AS {c}" for c in _DATES)
                   + " FROM notifications")

CAST_INTEGERS_SQL = f"SELECT nu_notific AS nu_notific, {S.read_int('nu_idade_n')} AS nu_idade_n FROM notifications"

CAST_FLOATS_SQL = f"SELECT nu_notific AS nu_notific, {S.read_double('obes_imc')} AS obes_imc FROM notifications"

DECODE_FLAGS_SQL = ("SELECT nu_notific AS nu_notific, "
                    + ", ".join(f"{S.flag(c)} AS {c}" for c in P.FLAGS) + " FROM notifications")

MARK_CATEGORIES_SQL = (f"SELECT lower({S.strip('nu_notific')}) AS nu_notific, sg_uf_not AS sg_uf_not, "
                       "sg_uf AS sg_uf, fab_cov_1 AS fab_cov_1, fab_cov_2 AS fab_cov_2, "
                       "fab_covref AS fab_covref FROM notifications")

DECODE_CODES_SQL = ("SELECT nu_notific AS nu_notific, "
                    + ", ".join(f"{S.decode(c, b)} AS {c}" for c, b in P.CODE_BOOKS.items())
                    + " FROM notifications")

FILTER_FLAG_SQL = "SELECT nu_notific AS nu_notific, TRUE AS hospital FROM notifications WHERE hospital = '1'"

FILTER_COHORT_SQL = (f"SELECT nu_notific AS nu_notific, {S.strip('co_mun_res')} AS co_mun_res "
                     f"FROM notifications WHERE classi_fin = '5' AND {S.strip('co_mun_res')} = '261160'")

DEDUPLICATE_SQL = S.one_row_per_key(DEDUPLICATE_COLUMNS)

_AGE = S.read_int("nu_idade_n")
_UNIT = f"lower({S.strip('tp_idade')})"
AGE_BAND_SQL = (
    f"SELECT nu_notific AS nu_notific, {_AGE} AS nu_idade_n, {_UNIT} AS tp_idade, "
    f"CASE WHEN {_UNIT} IN ('1', '2') THEN 'pediatrico' "
    f"WHEN {_UNIT} = '3' AND {_AGE} < 17 THEN 'pediatrico' "
    f"WHEN {_UNIT} = '3' AND {_AGE} >= 17 AND {_AGE} < 60 THEN 'adulto' "
    f"ELSE 'idoso' END AS grupo_risco FROM notifications")

_COUNT = "(" + " + ".join(f"CASE WHEN {c} = '1' THEN 1 ELSE 0 END" for c in P.COMORBIDITIES) + ")"
COUNT_FLAGS_SQL = f"SELECT nu_notific AS nu_notific, CAST({_COUNT} AS INTEGER) AS total_comorbidades FROM notifications"

CAP_BUCKET_SQL = (
    f"SELECT nu_notific, total_comorbidades, CASE WHEN total_comorbidades >= 3 THEN '3+' "
    f"ELSE CAST(total_comorbidades AS VARCHAR) END AS n_comorbidades FROM ({COUNT_FLAGS_SQL})")
