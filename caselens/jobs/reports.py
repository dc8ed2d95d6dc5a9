"""Cohort reports over hospitalised cases of the raw feeds.

Every report first reduces the feed to one row per raw key (only the columns it
reads), keeps rows whose hospital code is exactly '1', reads the columns as the
curated table stores them, and then groups once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.functions import decode_flag, is_code, parse_date, read_int, strip_ws
from caselens.jobs import sql as S
from caselens.jobs.common import CURRENT, MUNICIPALITIES, PRIOR, raw
from caselens.plans import preset as P
from caselens.plans import reports as R
from caselens.plans.cases import case_frame, hospitalised

AGE_BAND_COLUMNS = ("classi_fin", "co_mun_res", "nu_idade_n", "tp_idade", "uti", "evolucao")
COMORBIDITY_COLUMNS = ("classi_fin", "uti", "evolucao", *P.COMORBIDITIES)


def _cases(spark, data_dir, columns, name=CURRENT) -> DataFrame:
    return case_frame(raw(spark, data_dir, name), columns)


def severity_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, ICU and death rates per age band for COVID-19 cases living in the city."""
    return R.severity_by_age_band(_cases(spark, data_dir, AGE_BAND_COLUMNS))


def severity_by_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, ICU and death rates of COVID-19 cases per comorbidity bucket, ordered."""
    return R.severity_by_comorbidity(_cases(spark, data_dir, COMORBIDITY_COLUMNS))


def sort_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comorbidity report sorted ascending by its text bucket label."""
    return severity_by_comorbidity(spark, data_dir).orderBy("n_comorbidades")


def severity_by_age_band_and_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ("classi_fin", "nu_idade_n", "tp_idade", "uti", "evolucao", *P.COMORBIDITIES)
    return R.severity_by_age_band_and_comorbidity(_cases(spark, data_dir, cols))


def severity_by_municipality_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.severity_by_municipality_age_band(_cases(spark, data_dir, AGE_BAND_COLUMNS))


SEVERITY_COLUMNS = ("classi_fin", "uti", "evolucao")


def severity_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hospitalised cases per final diagnosis label (unknown codes: NULL group)."""
    cases = _cases(spark, data_dir, SEVERITY_COLUMNS)
    return R.severity_by(cases, F.col("classi_fin"), "classi_fin", covid_only=False)


def severity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = _cases(spark, data_dir, (*SEVERITY_COLUMNS, "sg_uf"))
    return R.severity_by(cases, R.state_of_residence(), "sg_uf")


def severity_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = _cases(spark, data_dir, (*SEVERITY_COLUMNS, "cs_sexo"))
    return R.severity_by(cases, F.col("cs_sexo"), "cs_sexo")


def severity_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = _cases(spark, data_dir, (*SEVERITY_COLUMNS, "cs_raca"))
    return R.severity_by(cases, F.col("cs_raca"), "cs_raca")


def severity_by_vaccination_status(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = _cases(spark, data_dir, (*SEVERITY_COLUMNS, "vacina_cov"))
    return R.severity_by(cases, F.col("vacina_cov"), "vacina_cov")


def severity_by_age_band_and_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, ICU and death rates of COVID-19 cases per age band and vaccination flag,
    so that vaccinated and unvaccinated cases are compared within the same ages."""
    cols = ("classi_fin", "nu_idade_n", "tp_idade", "uti", "evolucao", "vacina_cov")
    return R.severity_by_age_band_and_vaccination(_cases(spark, data_dir, cols))


def weekly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """COVID-19 cases per week of symptom onset (Monday start; unreadable onset: NULL)."""
    return R.weekly_severity(_cases(spark, data_dir, (*SEVERITY_COLUMNS, "dt_sin_pri")))


def comorbidity_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = _cases(spark, data_dir, ("classi_fin", *P.COMORBIDITY_SECTION))
    return R.comorbidity_prevalence(cases)


def symptom_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw diagnosis code and symptom: cases, yes and share."""
    cases = hospitalised(raw(spark, data_dir), ("classi_fin", *P.SYMPTOMS))
    cases = cases.select("classi_fin", *[decode_flag(s).alias(s) for s in P.SYMPTOMS])
    return R.symptom_prevalence(cases, "classi_fin")


def outcome_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.outcome_by_diagnosis(_cases(spark, data_dir, ("classi_fin", "evolucao")))


def cases_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitalised and COVID-19 cases per trimmed residence code, with the
    municipality's name and state. Counted per code before the join."""
    cases = hospitalised(raw(spark, data_dir), ("classi_fin", "co_mun_res"))
    per_code = (cases.groupBy(strip_ws("co_mun_res").alias("co_mun_res"))
                .agg(F.count(F.lit(1)).alias("cases"),
                     F.count_if(is_code("classi_fin", P.COVID_CODE)).alias("covid_cases")))
    names = raw(spark, data_dir, MUNICIPALITIES).select(
        F.col("CO_MUNICIPIO").alias("co_mun_res"), F.col("NO_MUNICIPIO").alias("no_municipio"),
        F.col("SG_UF").alias("sg_uf"))
    return per_code.join(names, "co_mun_res", "left").select(
        "co_mun_res", "no_municipio", "sg_uf", "cases", "covid_cases")


def incidence_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """COVID-19 cases per 100,000 residents of each state of the municipality list."""
    cases = hospitalised(raw(spark, data_dir), ("classi_fin", "co_mun_res"))
    per_code = (cases.filter(is_code("classi_fin", P.COVID_CODE))
                .groupBy(strip_ws("co_mun_res").alias("co_mun_res"))
                .agg(F.count(F.lit(1)).alias("cases")))
    munis = raw(spark, data_dir, MUNICIPALITIES).select(
        F.col("CO_MUNICIPIO").alias("co_mun_res"), F.col("SG_UF").alias("sg_uf"),
        F.col("POPULACAO").alias("populacao"))
    # Per-code counts are at most one row per code, so joining them to the list is cheap.
    per_state_cases = (per_code.join(munis.select("co_mun_res", "sg_uf"), "co_mun_res")
                       .groupBy("sg_uf").agg(F.sum("cases").alias("cases")))
    population = munis.groupBy("sg_uf").agg(F.sum("populacao").cast("bigint").alias("population"))
    out = population.join(per_state_cases, "sg_uf", "left")
    cases_col = F.coalesce(F.col("cases"), F.lit(0)).cast("bigint")
    return out.select("sg_uf", cases_col.alias("cases"), "population",
                      F.try_divide(cases_col * F.lit(100000.0), F.col("population").cast("double"))
                      .alias("per_100k"))


def top_municipalities_by_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten residence codes with most COVID-19 deaths (ties: code ascending).

    The ranking is a top-k: each task keeps its best ten before the merge."""
    cases = hospitalised(raw(spark, data_dir), ("classi_fin", "evolucao", "co_mun_res"))
    deaths = (cases.filter(is_code("classi_fin", P.COVID_CODE) & is_code("evolucao", P.DEATH_CODE))
              .select(strip_ws("co_mun_res").alias("co_mun_res"))
              .filter(F.col("co_mun_res").isNotNull())
              .groupBy("co_mun_res").agg(F.count(F.lit(1)).alias("deaths")))
    top = deaths.orderBy(F.desc("deaths"), F.asc("co_mun_res")).limit(10)
    rank = F.row_number().over(Window.orderBy(F.desc("deaths"), F.asc("co_mun_res")))
    return top.select(rank.cast("int").alias("rank"), "co_mun_res", "deaths")


def severity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comorbidity report of the current and previous-year feeds side by side."""
    parts = []
    for year, name in ((P.CURRENT_YEAR, CURRENT), (P.PRIOR_YEAR, PRIOR)):
        rep = R.severity_by_comorbidity(_cases(spark, data_dir, COMORBIDITY_COLUMNS, name))
        parts.append(rep.select(F.lit(year).alias("feed_year"), *rep.columns))
    return parts[0].unionByName(parts[1])


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of age in years of hospitalised cases per raw diagnosis code."""
    cases = hospitalised(raw(spark, data_dir), ("classi_fin", "nu_idade_n", "tp_idade"))
    ages = (cases.filter(strip_ws("tp_idade") == P.AGE_UNIT_YEARS)
            .select("classi_fin", read_int("nu_idade_n").alias("age"))
            .filter(F.col("age").isNotNull()))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], 10000)
    return ages.groupBy("classi_fin").agg(q.alias("q")).select(
        "classi_fin", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def approx_length_of_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days from admission to outcome of
    hospitalised COVID-19 cases, per raw outcome code."""
    cases = hospitalised(raw(spark, data_dir), ("classi_fin", "evolucao", "dt_interna", "dt_evoluca"))
    stay = F.datediff(parse_date("dt_evoluca"), parse_date("dt_interna"))
    values = (cases.filter(is_code("classi_fin", P.COVID_CODE))
              .select("evolucao", stay.alias("days")).filter(F.col("days") >= 0))
    q = F.percentile_approx("days", [0.5, 0.9], 10000)
    return values.groupBy("evolucao").agg(q.alias("q")).select(
        "evolucao", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


def approx_reporting_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days from onset to notification per
    raw notifying state code, over all raw rows."""
    df = raw(spark, data_dir)
    delay = F.datediff(parse_date("DT_NOTIFIC"), parse_date("DT_SIN_PRI"))
    values = df.select(F.col("SG_UF_NOT").alias("sg_uf_not"), delay.alias("days")).filter(F.col("days") >= 0)
    q = F.percentile_approx("days", [0.5, 0.9], 10000)
    return values.groupBy("sg_uf_not").agg(q.alias("q")).select(
        "sg_uf_not", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


def typing_delay_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days from notification to typing-in per
    notifying state, over all raw rows: where reports wait longest to be entered."""
    delay = F.datediff(parse_date("DT_DIGITA"), parse_date("DT_NOTIFIC"))
    values = raw(spark, data_dir).select(F.upper(strip_ws("SG_UF_NOT")).alias("sg_uf_not"), delay.alias("days"))
    q = F.percentile_approx("days", [0.5, 0.9], 10000)
    return values.filter(F.col("days") >= 0).groupBy("sg_uf_not").agg(q.alias("q")).select(
        "sg_uf_not", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


def severity_by_municipality_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age-band report of every residence municipality, with its name and health region."""
    report = severity_by_municipality_age_band(spark, data_dir)
    names = raw(spark, data_dir, MUNICIPALITIES).select(
        F.col("CO_MUNICIPIO").alias("co_mun_res"), F.col("NO_MUNICIPIO").alias("no_municipio"),
        F.col("NO_REGIONAL").alias("no_regional"))
    return report.join(names, "co_mun_res", "left").select(
        "co_mun_res", "no_municipio", "no_regional", "grupo_risco", "total_casos", "taxa_uti", "taxa_letalidade")


def approx_distinct_keys_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raw keys per notifying state code (HyperLogLog++, 1% rsd)."""
    df = raw(spark, data_dir)
    return df.groupBy(F.col("SG_UF_NOT").alias("sg_uf_not")).agg(
        F.approx_count_distinct("NU_NOTIFIC", 0.01).cast("double").alias("distinct_keys"))


def approx_frequent_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residence codes holding at least 1% of the rows that have a code.

    Counts per code are exact (a partial aggregate per task, one row per code on the
    wire), which is within any estimate's tolerance; the share threshold is applied
    against the total row count, computed as a scalar subquery."""
    codes = raw(spark, data_dir).select(strip_ws("CO_MUN_RES").alias("co_mun_res")).filter(
        F.col("co_mun_res").isNotNull())
    counts = codes.groupBy("co_mun_res").agg(F.count(F.lit(1)).alias("n"))
    total = codes.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("n") * 100 >= total).select(
        "co_mun_res", F.col("n").cast("double").alias("approx_rows"))


# --- SQL statements of the same results -------------------------------------------

def _band(age: str, unit: str) -> str:
    return (f"CASE WHEN {unit} IN ('1', '2') THEN 'pediatrico' "
            f"WHEN {unit} = '3' AND {age} < 17 THEN 'pediatrico' "
            f"WHEN {unit} = '3' AND {age} >= 17 AND {age} < 60 THEN 'adulto' ELSE 'idoso' END")


def _rates(cases: str = "total_casos", icu: str = "taxa_uti", death: str = "taxa_letalidade") -> str:
    return (f"CAST(count(*) AS BIGINT) AS {cases}, "
            f"CAST(count(*) FILTER (WHERE uti = '1') AS DOUBLE) / count(*) AS {icu}, "
            f"CAST(count(*) FILTER (WHERE evolucao = '2') AS DOUBLE) / count(*) AS {death}")


_BUCKET = ("CASE WHEN (" + " + ".join(f"CASE WHEN {c} = '1' THEN 1 ELSE 0 END" for c in P.COMORBIDITIES)
           + ") >= 3 THEN '3+' ELSE CAST((" + " + ".join(
               f"CASE WHEN {c} = '1' THEN 1 ELSE 0 END" for c in P.COMORBIDITIES) + ") AS VARCHAR) END")

SEVERITY_BY_AGE_BAND_SQL = (
    f"SELECT {_band(S.read_int('nu_idade_n'), S.strip('tp_idade'))} AS grupo_risco, "
    f"{_rates('quantidade', 'taxa_uti', 'taxa_obito')} "
    f"FROM ({S.hospitalised(AGE_BAND_COLUMNS)}) "
    f"WHERE classi_fin = '5' AND {S.strip('co_mun_res')} = '261160' GROUP BY 1")

SEVERITY_BY_COMORBIDITY_SQL = (
    f"SELECT {_BUCKET} AS n_comorbidades, {_rates()} FROM ({S.hospitalised(COMORBIDITY_COLUMNS)}) "
    f"WHERE classi_fin = '5' GROUP BY 1 ORDER BY 1")

SEVERITY_BY_AGE_BAND_AND_COMORBIDITY_SQL = (
    f"SELECT {_band(S.read_int('nu_idade_n'), S.strip('tp_idade'))} AS grupo_risco, "
    f"{_BUCKET} AS n_comorbidades, {_rates()} "
    f"FROM ({S.hospitalised(('classi_fin', 'nu_idade_n', 'tp_idade', 'uti', 'evolucao', *P.COMORBIDITIES))}) "
    f"WHERE classi_fin = '5' GROUP BY 1, 2")

SEVERITY_BY_MUNICIPALITY_AGE_BAND_SQL = (
    f"SELECT {S.strip('co_mun_res')} AS co_mun_res, "
    f"{_band(S.read_int('nu_idade_n'), S.strip('tp_idade'))} AS grupo_risco, {_rates()} "
    f"FROM ({S.hospitalised(AGE_BAND_COLUMNS)}) WHERE classi_fin = '5' GROUP BY 1, 2")

SEVERITY_BY_DIAGNOSIS_SQL = (
    f"SELECT {S.decode('classi_fin', P.CODE_BOOKS['classi_fin'])} AS classi_fin, {_rates()} "
    f"FROM ({S.hospitalised(SEVERITY_COLUMNS)}) GROUP BY 1")

SEVERITY_BY_STATE_SQL = (
    f"SELECT upper({S.strip('sg_uf')}) AS sg_uf, {_rates()} "
    f"FROM ({S.hospitalised((*SEVERITY_COLUMNS, 'sg_uf'))}) WHERE classi_fin = '5' GROUP BY 1")

SEVERITY_BY_SEX_SQL = (
    f"SELECT {S.decode('cs_sexo', P.CODE_BOOKS['cs_sexo'])} AS cs_sexo, {_rates()} "
    f"FROM ({S.hospitalised((*SEVERITY_COLUMNS, 'cs_sexo'))}) WHERE classi_fin = '5' GROUP BY 1")

SEVERITY_BY_RACE_SQL = (
    f"SELECT {S.decode('cs_raca', P.CODE_BOOKS['cs_raca'])} AS cs_raca, {_rates()} "
    f"FROM ({S.hospitalised((*SEVERITY_COLUMNS, 'cs_raca'))}) WHERE classi_fin = '5' GROUP BY 1")

SEVERITY_BY_VACCINATION_STATUS_SQL = (
    f"SELECT {S.flag('vacina_cov')} AS vacina_cov, {_rates()} "
    f"FROM ({S.hospitalised((*SEVERITY_COLUMNS, 'vacina_cov'))}) WHERE classi_fin = '5' GROUP BY 1")

SEVERITY_BY_AGE_BAND_AND_VACCINATION_SQL = (
    f"SELECT {_band(S.read_int('nu_idade_n'), S.strip('tp_idade'))} AS grupo_risco, "
    f"{S.flag('vacina_cov')} AS vacina_cov, {_rates()} "
    f"FROM ({S.hospitalised(('classi_fin', 'nu_idade_n', 'tp_idade', 'uti', 'evolucao', 'vacina_cov'))}) "
    f"WHERE classi_fin = '5' GROUP BY 1, 2")

_ONSET = S.read_date("dt_sin_pri")
WEEKLY_SEVERITY_SQL = (
    f"SELECT CAST(date_trunc('week', {_ONSET}) AS DATE) AS week_start, {_rates()} "
    f"FROM ({S.hospitalised((*SEVERITY_COLUMNS, 'dt_sin_pri'))}) WHERE classi_fin = '5' GROUP BY 1")

COMORBIDITY_PREVALENCE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS flag, CAST(count(*) AS BIGINT) AS cases, "
    f"CAST(count(*) FILTER (WHERE {f} = '1') AS BIGINT) AS yes, "
    f"CAST(count(*) FILTER (WHERE {f} IN ('1', '2')) AS BIGINT) AS known, "
    f"CAST(count(*) FILTER (WHERE {f} = '1') AS DOUBLE) / count(*) AS share_yes, "
    f"CAST(count(*) FILTER (WHERE {f} = '1') AS DOUBLE) / nullif(count(*) FILTER (WHERE {f} IN ('1', '2')), 0) "
    f"AS share_yes_known FROM ({S.hospitalised(('classi_fin', *P.COMORBIDITY_SECTION))}) WHERE classi_fin = '5'"
    for f in P.COMORBIDITY_SECTION)

SYMPTOM_PREVALENCE_SQL = " UNION ALL ".join(
    f"SELECT classi_fin, '{s}' AS symptom, CAST(count(*) AS BIGINT) AS cases, "
    f"CAST(count(*) FILTER (WHERE {s} = '1') AS BIGINT) AS yes, "
    f"CAST(count(*) FILTER (WHERE {s} = '1') AS DOUBLE) / count(*) AS share_yes "
    f"FROM ({S.hospitalised(('classi_fin', *P.SYMPTOMS))}) GROUP BY classi_fin"
    for s in P.SYMPTOMS)

OUTCOME_BY_DIAGNOSIS_SQL = (
    f"SELECT {S.decode('classi_fin', P.CODE_BOOKS['classi_fin'])} AS classi_fin, "
    f"{S.decode('evolucao', P.CODE_BOOKS['evolucao'])} AS evolucao, CAST(count(*) AS BIGINT) AS cases "
    f"FROM ({S.hospitalised(('classi_fin', 'evolucao'))}) GROUP BY 1, 2")

CASES_BY_MUNICIPALITY_SQL = (
    f"SELECT c.co_mun_res, m.no_municipio AS no_municipio, m.sg_uf AS sg_uf, c.cases, c.covid_cases FROM ("
    f"SELECT {S.strip('co_mun_res')} AS co_mun_res, CAST(count(*) AS BIGINT) AS cases, "
    f"CAST(count(*) FILTER (WHERE classi_fin = '5') AS BIGINT) AS covid_cases "
    f"FROM ({S.hospitalised(('classi_fin', 'co_mun_res'))}) GROUP BY 1) AS c "
    f"LEFT JOIN municipalities AS m ON c.co_mun_res = m.co_municipio")

INCIDENCE_BY_STATE_SQL = (
    f"WITH cases AS (SELECT m.sg_uf, count(*) AS cases FROM ({S.hospitalised(('classi_fin', 'co_mun_res'))}) AS h "
    f"JOIN municipalities AS m ON {S.strip('h.co_mun_res')} = m.co_municipio WHERE h.classi_fin = '5' GROUP BY 1), "
    f"pop AS (SELECT sg_uf AS sg_uf, CAST(sum(populacao) AS BIGINT) AS population FROM municipalities GROUP BY 1) "
    f"SELECT pop.sg_uf AS sg_uf, CAST(coalesce(cases.cases, 0) AS BIGINT) AS cases, pop.population, "
    f"coalesce(cases.cases, 0) * 100000.0 / pop.population AS per_100k "
    f"FROM pop LEFT JOIN cases ON pop.sg_uf = cases.sg_uf")

TOP_MUNICIPALITIES_BY_DEATHS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY deaths DESC, co_mun_res) AS INTEGER) AS rank, co_mun_res, deaths "
    f"FROM (SELECT {S.strip('co_mun_res')} AS co_mun_res, CAST(count(*) AS BIGINT) AS deaths "
    f"FROM ({S.hospitalised(('classi_fin', 'evolucao', 'co_mun_res'))}) "
    f"WHERE classi_fin = '5' AND evolucao = '2' AND co_mun_res IS NOT NULL GROUP BY 1) "
    f"ORDER BY deaths DESC, co_mun_res LIMIT 10")

SEVERITY_BY_YEAR_SQL = (
    f"SELECT 2024 AS feed_year, {_BUCKET} AS n_comorbidades, {_rates()} "
    f"FROM ({S.hospitalised(COMORBIDITY_COLUMNS)}) WHERE classi_fin = '5' GROUP BY 2 "
    f"UNION ALL "
    f"SELECT 2023 AS feed_year, {_BUCKET} AS n_comorbidades, {_rates()} "
    f"FROM ({S.hospitalised(COMORBIDITY_COLUMNS, 'notifications_prior')}) WHERE classi_fin = '5' GROUP BY 2")
