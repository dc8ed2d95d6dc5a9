"""Cohort reports over a case frame.

A case frame has one row per notification of a hospitalised case, with flags as
booleans, coded columns as their labels, ``nu_idade_n`` as an integer and
``tp_idade`` and ``co_mun_res`` trimmed: the shape of the curated table, which
:func:`caselens.plans.cases.case_frame` also builds straight from a raw feed.
Every report is a filter, one grouping and exact count ratios.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions import age_band, cap_bucket, count_true, safe_rate, strip_ws, week_start
from caselens.operators.aggregates import flag_prevalence, severity
from caselens.plans import preset as P

SEVERITY = ("total_casos", "taxa_uti", "taxa_letalidade")


def is_covid(cases: DataFrame) -> Column:
    return F.coalesce(F.col("classi_fin") == P.COVID_LABEL, F.lit(False))


def icu() -> Column:
    return F.coalesce(F.col("uti"), F.lit(False))


def died() -> Column:
    """Death from the disease: the 'Óbito' label only, not death from another cause."""
    return F.coalesce(F.col("evolucao") == P.DEATH_LABEL, F.lit(False))


def risk_group() -> Column:
    return age_band(F.col("nu_idade_n"), F.col("tp_idade"), years_unit=P.AGE_UNIT_YEARS,
                    child_units=P.AGE_UNITS_CHILD, adult_from=P.ADULT_FROM_YEARS,
                    elderly_from=P.ELDERLY_FROM_YEARS, labels=P.AGE_BANDS)


def comorbidity_bucket() -> Column:
    return cap_bucket(count_true(P.COMORBIDITIES), P.COMORBIDITY_CAP)


def covid_cases(cases: DataFrame) -> DataFrame:
    return cases.filter(is_covid(cases))


def severity_by_age_band(cases: DataFrame, city: str = P.CITY_CODE) -> DataFrame:
    """COVID-19 cases living in ``city``: quantidade, taxa_uti, taxa_obito per age band."""
    cohort = covid_cases(cases).filter(F.coalesce(F.col("co_mun_res") == city, F.lit(False)))
    return severity(cohort, [risk_group().alias("grupo_risco")], icu(), died(),
                    ("quantidade", "taxa_uti", "taxa_obito"))


def severity_by_comorbidity(cases: DataFrame) -> DataFrame:
    """COVID-19 cases per comorbidity bucket '0', '1', '2', '3+', ordered by bucket."""
    return (severity(covid_cases(cases), [comorbidity_bucket().alias("n_comorbidades")],
                     icu(), died(), SEVERITY)
            .orderBy("n_comorbidades"))


def severity_by(cases: DataFrame, group: Column, name: str, covid_only: bool = True) -> DataFrame:
    """Cases, ICU rate and death rate per value of ``group`` (NULL is a group)."""
    cohort = covid_cases(cases) if covid_only else cases
    return severity(cohort, [group.alias(name)], icu(), died(), SEVERITY)


def severity_by_age_band_and_comorbidity(cases: DataFrame) -> DataFrame:
    return severity(covid_cases(cases), [risk_group().alias("grupo_risco"),
                                         comorbidity_bucket().alias("n_comorbidades")],
                    icu(), died(), SEVERITY)


def severity_by_municipality_age_band(cases: DataFrame) -> DataFrame:
    return severity(covid_cases(cases), [F.col("co_mun_res"), risk_group().alias("grupo_risco")],
                    icu(), died(), SEVERITY)


def severity_by_age_band_and_vaccination(cases: DataFrame) -> DataFrame:
    """COVID-19 cases per age band and COVID-19 vaccination flag (NULL: unknown)."""
    return severity(covid_cases(cases), [risk_group().alias("grupo_risco"), F.col("vacina_cov")],
                    icu(), died(), SEVERITY)


def weekly_severity(cases: DataFrame) -> DataFrame:
    return severity(covid_cases(cases), [week_start("dt_sin_pri").alias("week_start")],
                    icu(), died(), SEVERITY)


def state_of_residence() -> Column:
    return F.upper(strip_ws(F.col("sg_uf")))


def comorbidity_prevalence(cases: DataFrame) -> DataFrame:
    """Per comorbidity-section flag among COVID-19 cases: yes, known and shares."""
    flags = P.COMORBIDITY_SECTION
    return flag_prevalence(covid_cases(cases), flags,
                           yes={f: F.col(f) for f in flags},
                           known={f: F.col(f).isNotNull() for f in flags})


def symptom_prevalence(cases: DataFrame, by: str = "classi_fin") -> DataFrame:
    """Per group and symptom: cases, yes and share_yes."""
    out = flag_prevalence(cases, P.SYMPTOMS, yes={f: F.col(f) for f in P.SYMPTOMS}, by=[by])
    return out.withColumnRenamed("flag", "symptom")


def outcome_by_diagnosis(cases: DataFrame) -> DataFrame:
    return cases.groupBy("classi_fin", "evolucao").agg(F.count(F.lit(1)).alias("cases"))


def death_rate(cases: DataFrame) -> Column:
    return safe_rate(F.count_if(died()), F.count(F.lit(1)))
