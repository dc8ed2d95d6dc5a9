"""Jobs on how hospitalised cases fare: outcomes by day of stay, severity against what a state's
cases would suggest, protection by vaccination, and conditions that occur together."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions import is_code, parse_date, read_int, safe_rate, strip_ws
from caselens.jobs import sql as S
from caselens.jobs.common import raw
from caselens.jobs.surveillance import named_conditions
from caselens.operators.epidemiology import (cumulative_incidence, matched_rates, observed_and_expected,
                                             stratified_odds_ratio)
from caselens.operators.intervals import clustered_rates
from caselens.operators.itemsets import frequent_sets
from caselens.plans import preset as P
from caselens.plans import reports as R
from caselens.plans.cases import case_frame, hospitalised

#: Last day on which outcomes of the current feed are followed.
FOLLOWED_TO = date(2024, 12, 31)
#: Outcomes that end a case; one that is open or unknown doesn't.
END_CODES = ("1", "2", "3")
DOSES = ("dose_1_cov", "dose_2_cov", "dose_ref", "dos_re_bi")
#: A set of conditions counts from this share of the cohort and number of cases on.
SET_SHARE, SET_CASES = 1000, 10


def _with_ages(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Hospitalised cases with their raw ``columns`` and age band."""
    rows = hospitalised(raw(spark, data_dir), (*columns, "nu_idade_n", "tp_idade"))
    ages = {"nu_idade_n": read_int("nu_idade_n"), "tp_idade": strip_ws("tp_idade")}
    return rows.withColumns(ages).select(*columns, R.risk_group().alias("grupo_risco"))


def stay_outcome_curves(spark: SparkSession, data_dir: str, until: date = FOLLOWED_TO) -> DataFrame:
    """Chance of having died or recovered by each day since admission, per age band. Cases still
    open on ``until`` count as long as they were followed."""
    rows = _with_ages(spark, data_dir, ("classi_fin", "dt_interna", "evolucao", "dt_evoluca"))
    cases = rows.filter(F.col("classi_fin") == P.COVID_CODE).select(
        "evolucao", "grupo_risco", parse_date("dt_interna").alias("admitted"),
        F.when(F.col("evolucao").isin(*END_CODES), parse_date("dt_evoluca")).alias("end"))
    followed = cases.filter((F.col("admitted") <= F.lit(until)) & (
        ~F.coalesce(F.col("evolucao").isin(*END_CODES), F.lit(False)) | (F.col("end") >= F.col("admitted"))))
    ended = F.coalesce(F.col("end") <= F.lit(until), F.lit(False))
    days = followed.withColumns({"ended": ended, "day": F.datediff(F.when(ended, F.col("end")).otherwise(F.lit(until)), "admitted")})
    return cumulative_incidence(days, "grupo_risco", "day", F.col("ended"), {
        "chance_death": F.col("evolucao") == P.DEATH_CODE, "chance_recovery": F.col("evolucao") == "1"})


def severity_excess_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICU and death rates per state of residence beside those that its cases' ages and numbers of
    comorbidities would suggest."""
    cases = R.covid_cases(case_frame(raw(spark, data_dir), (
        "classi_fin", "uti", "evolucao", "sg_uf", "nu_idade_n", "tp_idade", *P.COMORBIDITIES)))
    strata = {"grupo_risco": R.risk_group(), "n_comorbidades": R.comorbidity_bucket()}
    found = observed_and_expected(cases.withColumns({"sg_uf": R.state_of_residence(), **strata}), "sg_uf", list(strata),
                                  {"uti": R.icu(), "letalidade": R.died()})
    return found.select("sg_uf", F.col("cases").alias("total_casos"),
                        F.col("uti").alias("taxa_uti"), F.col("uti_expected").alias("uti_esperada"),
                        F.col("uti_ratio").alias("razao_uti"), F.col("letalidade").alias("taxa_letalidade"),
                        F.col("letalidade_expected").alias("letalidade_esperada"),
                        F.col("letalidade_ratio").alias("razao_letalidade"))


def severity_with_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICU and death rates of COVID-19 cases per state of residence with 95% confidence intervals
    that allow for health units whose cases fare alike."""
    cases = R.covid_cases(case_frame(raw(spark, data_dir), ("classi_fin", "uti", "evolucao", "sg_uf", "co_uni_not")))
    places = {"sg_uf": R.state_of_residence(), "co_uni_not": strip_ws("co_uni_not")}
    found = clustered_rates(cases.withColumns(places), "sg_uf", "co_uni_not", {"taxa_uti": R.icu(), "taxa_letalidade": R.died()})
    return found.withColumnsRenamed({"cases": "total_casos", "clusters": "unidades"})


def vaccine_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds that a tested patient has COVID-19 rather than another infection, per full year since
    the last dose and compared with unvaccinated patients of the same month and age band."""
    rows = _with_ages(spark, data_dir, ("amostra", "classi_fin", "vacina_cov", "dt_sin_pri", *DOSES))
    onset = parse_date("dt_sin_pri")
    tested = rows.filter(is_code("amostra", "1") & F.col("classi_fin").isin(*P.ACCEPTED_CODES["classi_fin"])).select(
        "classi_fin", "vacina_cov", "grupo_risco", onset.alias("onset"),
        F.greatest(*(F.when(parse_date(d) <= onset, parse_date(d)) for d in DOSES)).alias("last_dose"))
    cohort = tested.filter(F.col("onset").isNotNull() & (
        (is_code("vacina_cov", "1") & F.col("last_dose").isNotNull()) | is_code("vacina_cov", "2")))
    years = F.when(is_code("vacina_cov", "1"), F.floor(F.datediff("onset", "last_dose") / 365).cast("int"))
    return stratified_odds_ratio(
        cohort.withColumns({"years_since_dose": years, "month": F.trunc("onset", "month")}),
        "years_since_dose", ["month", "grupo_risco"], F.col("classi_fin") == P.COVID_CODE)


def matched_vaccination_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICU and death rates of vaccinated COVID-19 cases beside those of as many unvaccinated ones
    of the same sex, month of onset, number of comorbidities and five years of age, per age band."""
    cases = R.covid_cases(case_frame(raw(spark, data_dir), (
        "classi_fin", "uti", "evolucao", "vacina_cov", "cs_sexo", "dt_sin_pri", "nu_idade_n", "tp_idade", *P.COMORBIDITIES)))
    strata = {"month": F.trunc("dt_sin_pri", "month"), "n_comorbidades": R.comorbidity_bucket(),
              "years": F.when(F.col("tp_idade") == "3", F.floor(F.col("nu_idade_n") / 5))}
    found = matched_rates(cases.withColumns({"grupo_risco": R.risk_group(), **strata}), "grupo_risco",
                          F.col("vacina_cov"), ["cs_sexo", *strata], {"uti": R.icu(), "letalidade": R.died()})
    return found.select(
        "grupo_risco", F.col("pairs").alias("pares"), F.col("unmatched").alias("sem_par"),
        *(F.col(f"{e}_{side}").alias(f"{e}_{name}") for e in ("uti", "letalidade")
          for side, name in (("exposed", "vacinados"), ("unexposed", "nao_vacinados"))))


def frequent_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions, ticked or written as free text, that occur together in COVID-19 cases, with ICU
    and death rates of the cases that have them all."""
    flags = P.COMORBIDITY_SECTION
    cases = hospitalised(raw(spark, data_dir), ("classi_fin", "uti", "evolucao", "morb_desc", *flags)).filter(
        F.col("classi_fin") == P.COVID_CODE)
    ticked = F.array_compact(F.array(*(F.when(is_code(f, "1"), F.lit(f)) for f in flags)))
    baskets = cases.select("uti", "evolucao", F.concat(ticked, named_conditions("morb_desc")).alias("condicoes"))
    least = max(SET_CASES, -(-baskets.count() // SET_SHARE))
    sets = frequent_sets(baskets, "condicoes", least, {
        "icu": is_code("uti", P.ICU_CODE), "deaths": is_code("evolucao", P.DEATH_CODE)})
    return sets.select("condicoes", F.col("rows").alias("total_casos"), safe_rate("icu", "rows").alias("taxa_uti"),
                       safe_rate("deaths", "rows").alias("taxa_letalidade"))


_AGE = S.read_int("nu_idade_n")
_UNIT = S.strip("tp_idade")
_BAND = (f"CASE WHEN {_UNIT} IN ('1', '2') OR {_UNIT} = '3' AND {_AGE} < 17 THEN 'pediatrico' "
         f"WHEN {_UNIT} = '3' AND {_AGE} >= 17 AND {_AGE} < 60 THEN 'adulto' ELSE 'idoso' END")

STAY_OUTCOME_CURVES_SQL = f"""
WITH cases AS (
    SELECT {_BAND} AS grupo_risco, evolucao, {S.read_date('dt_interna')} AS admitted,
           CASE WHEN evolucao IN ('1', '2', '3') THEN {S.read_date('dt_evoluca')} END AS last_day
    FROM ({S.hospitalised(("classi_fin", "dt_interna", "evolucao", "dt_evoluca", "nu_idade_n", "tp_idade"))})
    WHERE classi_fin = '5'
), followed AS (
    SELECT grupo_risco, evolucao, coalesce(last_day <= DATE '2024-12-31', FALSE) AS ended,
           least(coalesce(last_day, DATE '2024-12-31'), DATE '2024-12-31') - admitted AS day
    FROM cases
    WHERE admitted <= DATE '2024-12-31' AND (coalesce(evolucao, '') NOT IN ('1', '2', '3') OR last_day >= admitted)
), days AS (
    SELECT e.grupo_risco, e.day, e.ends, e.deaths, e.recoveries,
           (SELECT count(*) FROM followed f WHERE f.grupo_risco = e.grupo_risco AND f.day >= e.day) AS at_risk
    FROM (SELECT grupo_risco, day, count(*) AS ends, count(*) FILTER (evolucao = '2') AS deaths,
                 count(*) FILTER (evolucao = '1') AS recoveries
          FROM followed WHERE ended GROUP BY ALL) e
), open_before AS (
    SELECT *, coalesce(product(1 - ends / at_risk) OVER (PARTITION BY grupo_risco ORDER BY day
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS still_open
    FROM days
)
SELECT grupo_risco, CAST(day AS INTEGER) AS day, at_risk,
       sum(still_open * deaths / at_risk) OVER upto AS chance_death,
       sum(still_open * recoveries / at_risk) OVER upto AS chance_recovery
FROM open_before
WINDOW upto AS (PARTITION BY grupo_risco ORDER BY day)
"""

_COUNT = " + ".join(f"CAST({S.yes(c)} AS INTEGER)" for c in P.COMORBIDITIES)
SEVERITY_EXCESS_BY_STATE_SQL = f"""
WITH cases AS (
    SELECT upper({S.strip('sg_uf')}) AS sg_uf, {_BAND} AS band, least({_COUNT}, 3) AS n,
           CAST({S.yes('uti')} AS INTEGER) AS icu, CAST(evolucao IS NOT DISTINCT FROM '2' AS INTEGER) AS died
    FROM ({S.hospitalised(("classi_fin", "uti", "evolucao", "sg_uf", "nu_idade_n", "tp_idade", *P.COMORBIDITIES))})
    WHERE classi_fin = '5'
), expected AS (
    SELECT *, avg(icu) OVER (PARTITION BY band, n) AS icu_there, avg(died) OVER (PARTITION BY band, n) AS died_there
    FROM cases
)
SELECT sg_uf, count(*) AS total_casos, avg(icu) AS taxa_uti, avg(icu_there) AS uti_esperada,
       CASE WHEN sum(icu_there) > 0 THEN sum(icu) / sum(icu_there) END AS razao_uti,
       avg(died) AS taxa_letalidade, avg(died_there) AS letalidade_esperada,
       CASE WHEN sum(died_there) > 0 THEN sum(died) / sum(died_there) END AS razao_letalidade
FROM expected GROUP BY sg_uf
"""

_DOSE = "greatest({})".format(", ".join(f"CASE WHEN {S.read_date(d)} <= {S.read_date('dt_sin_pri')} THEN {S.read_date(d)} END"
                                         for d in DOSES))
VACCINE_EFFECTIVENESS_SQL = f"""
WITH tested AS (
    SELECT classi_fin = '5' AS is_case, vacina_cov, {_BAND} AS band, {S.read_date('dt_sin_pri')} AS onset, {_DOSE} AS dose
    FROM ({S.hospitalised(("amostra", "classi_fin", "vacina_cov", "dt_sin_pri", "nu_idade_n", "tp_idade", *DOSES))})
    WHERE amostra = '1' AND classi_fin IN ('1', '2', '3', '4', '5')
), cohort AS (
    SELECT is_case, band, date_trunc('month', onset) AS month,
           CASE WHEN vacina_cov = '1' THEN CAST((onset - dose) // 365 AS INTEGER) END AS years_since_dose
    FROM tested WHERE onset IS NOT NULL AND (vacina_cov = '1' AND dose IS NOT NULL OR vacina_cov = '2')
), unvaccinated AS (
    SELECT month, band, count(*) FILTER (is_case) AS c, count(*) FILTER (NOT is_case) AS d
    FROM cohort WHERE years_since_dose IS NULL GROUP BY ALL
), vaccinated AS (
    SELECT years_since_dose, month, band, count(*) FILTER (is_case) AS a, count(*) FILTER (NOT is_case) AS b
    FROM cohort WHERE years_since_dose IS NOT NULL GROUP BY ALL
), strata AS (
    SELECT years_since_dose, a, b, coalesce(c, 0) AS c, coalesce(d, 0) AS d
    FROM vaccinated LEFT JOIN unvaccinated USING (month, band)
)
SELECT years_since_dose, CAST(sum(a) AS BIGINT) AS cases, CAST(sum(b) AS BIGINT) AS controls,
       CASE WHEN sum(b * c) > 0 THEN sum(a * d / (a + b + c + d)) / sum(b * c / (a + b + c + d)) END AS odds_ratio
FROM strata GROUP BY years_since_dose
"""

MATCHED_VACCINATION_COMPARISON_SQL = f"""
WITH cases AS (
    SELECT {_BAND} AS grupo_risco, vacina_cov AS v, CAST({S.yes('uti')} AS INTEGER) AS icu,
           CAST(evolucao IS NOT DISTINCT FROM '2' AS INTEGER) AS died,
           hash({S.decode('cs_sexo', P.CODE_BOOKS['cs_sexo'])}, date_trunc('month', {S.read_date('dt_sin_pri')}),
                least({_COUNT}, 3), CASE WHEN {_UNIT} = '3' THEN floor({_AGE} / 5) END) AS alike
    FROM ({S.hospitalised(("classi_fin", "uti", "evolucao", "vacina_cov", "cs_sexo", "dt_sin_pri", "nu_idade_n",
                           "tp_idade", *P.COMORBIDITIES))})
    WHERE classi_fin = '5'
), weighed AS (
    SELECT *, count(*) OVER (PARTITION BY grupo_risco, alike, v) AS own,
           count(*) FILTER (v IN ('1', '2')) OVER (PARTITION BY grupo_risco, alike) - own AS other,
           least(own, other) / own AS w
    FROM cases
)
SELECT grupo_risco, CAST(round(coalesce(sum(w) FILTER (v = '1'), 0)) AS BIGINT) AS pares,
       CAST(round(coalesce(sum(1 - w) FILTER (v IN ('1', '2')), 0)) AS BIGINT) AS sem_par,
       CASE WHEN pares > 0 THEN sum(w * icu) FILTER (v = '1') / pares END AS uti_vacinados,
       CASE WHEN pares > 0 THEN sum(w * icu) FILTER (v = '2') / pares END AS uti_nao_vacinados,
       CASE WHEN pares > 0 THEN sum(w * died) FILTER (v = '1') / pares END AS letalidade_vacinados,
       CASE WHEN pares > 0 THEN sum(w * died) FILTER (v = '2') / pares END AS letalidade_nao_vacinados
FROM weighed GROUP BY grupo_risco
"""
