"""Jobs agree with the SQL statements that state their results, on the small feed
and on the odd copy of the tables (NULLs, repeated rows and repeated keys)."""

import math

import duckdb
import pytest

from caselens.jobs import feed, history, outcomes, places, profiles, reports

TABLES = ("notifications", "notifications_prior", "notification_revisions", "municipalities")

PAIRS = [
    (feed.parse_dates, feed.PARSE_DATES_SQL), (feed.cast_integers, feed.CAST_INTEGERS_SQL),
    (feed.cast_floats, feed.CAST_FLOATS_SQL), (feed.decode_flags, feed.DECODE_FLAGS_SQL),
    (feed.mark_categories, feed.MARK_CATEGORIES_SQL), (feed.decode_codes, feed.DECODE_CODES_SQL),
    (feed.filter_flag, feed.FILTER_FLAG_SQL), (feed.filter_cohort, feed.FILTER_COHORT_SQL),
    (feed.deduplicate_feed, feed.DEDUPLICATE_SQL), (feed.age_band_feed, feed.AGE_BAND_SQL),
    (feed.count_flags, feed.COUNT_FLAGS_SQL), (feed.cap_bucket_feed, feed.CAP_BUCKET_SQL),
    (profiles.check_unique, profiles.CHECK_UNIQUE_SQL), (profiles.check_not_null, profiles.CHECK_NOT_NULL_SQL),
    (profiles.check_predicate, profiles.CHECK_PREDICATE_SQL),
    (profiles.check_accepted_values, profiles.CHECK_ACCEPTED_VALUES_SQL),
    (profiles.duplicate_key_report, profiles.DUPLICATE_KEY_REPORT_SQL),
    (profiles.exact_duplicate_rows, profiles.EXACT_DUPLICATE_ROWS_SQL),
    (profiles.code_distribution, profiles.CODE_DISTRIBUTION_SQL),
    (profiles.unparseable_dates_report, profiles.UNPARSEABLE_DATES_REPORT_SQL),
    (profiles.unknown_municipality_codes, profiles.UNKNOWN_MUNICIPALITY_CODES_SQL),
    (profiles.null_profile_feed, profiles.NULL_PROFILE_SQL),
    (profiles.null_profile_by_state, profiles.NULL_PROFILE_BY_STATE_SQL),
    (profiles.group_count_feed, profiles.GROUP_COUNT_SQL), (profiles.group_rates_feed, profiles.GROUP_RATES_SQL),
    (reports.severity_by_age_band, reports.SEVERITY_BY_AGE_BAND_SQL),
    (reports.severity_by_comorbidity, reports.SEVERITY_BY_COMORBIDITY_SQL),
    (reports.severity_by_age_band_and_comorbidity, reports.SEVERITY_BY_AGE_BAND_AND_COMORBIDITY_SQL),
    (reports.severity_by_municipality_age_band, reports.SEVERITY_BY_MUNICIPALITY_AGE_BAND_SQL),
    (reports.severity_by_diagnosis, reports.SEVERITY_BY_DIAGNOSIS_SQL),
    (reports.severity_by_state, reports.SEVERITY_BY_STATE_SQL), (reports.severity_by_sex, reports.SEVERITY_BY_SEX_SQL),
    (reports.severity_by_race, reports.SEVERITY_BY_RACE_SQL),
    (reports.severity_by_vaccination_status, reports.SEVERITY_BY_VACCINATION_STATUS_SQL),
    (reports.weekly_severity, reports.WEEKLY_SEVERITY_SQL),
    (reports.severity_by_age_band_and_vaccination, reports.SEVERITY_BY_AGE_BAND_AND_VACCINATION_SQL),
    (reports.comorbidity_prevalence, reports.COMORBIDITY_PREVALENCE_SQL),
    (reports.symptom_prevalence, reports.SYMPTOM_PREVALENCE_SQL),
    (reports.outcome_by_diagnosis, reports.OUTCOME_BY_DIAGNOSIS_SQL),
    (reports.cases_by_municipality, reports.CASES_BY_MUNICIPALITY_SQL),
    (reports.incidence_by_state, reports.INCIDENCE_BY_STATE_SQL),
    (reports.top_municipalities_by_deaths, reports.TOP_MUNICIPALITIES_BY_DEATHS_SQL),
    (reports.severity_by_year, reports.SEVERITY_BY_YEAR_SQL),
    (history.upsert_revisions, history.UPSERT_REVISIONS_SQL),
    (history.revision_outcome_changes, history.REVISION_OUTCOME_CHANGES_SQL),
    (history.late_revision_report, history.LATE_REVISION_REPORT_SQL),
    (history.icu_census_by_day, history.ICU_CENSUS_BY_DAY_SQL),
    (history.scan_parquet, history.SCAN_PARQUET_SQL),
    (history.lowercase_columns, history.LOWERCASE_COLUMNS_SQL),
    (history.select_columns, history.SELECT_COLUMNS_SQL),
    (history.schema_drift_report, history.SCHEMA_DRIFT_REPORT_SQL),
    (history.combine_years, history.COMBINE_YEARS_SQL),
    (profiles.drop_sparse_columns_feed, profiles.DROP_SPARSE_COLUMNS_SQL),
    (outcomes.stay_outcome_curves, outcomes.STAY_OUTCOME_CURVES_SQL),
    (outcomes.severity_excess_by_state, outcomes.SEVERITY_EXCESS_BY_STATE_SQL),
    (outcomes.vaccine_effectiveness, outcomes.VACCINE_EFFECTIVENESS_SQL),
    (outcomes.matched_vaccination_comparison, outcomes.MATCHED_VACCINATION_COMPARISON_SQL),
    (places.patient_flows_between_regions, places.PATIENT_FLOWS_SQL),
    (places.municipality_name_repair, places.MUNICIPALITY_NAME_REPAIR_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, dataset, job, sql):
    folder, con = dataset
    df = job(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    res = con.execute(sql)
    expected = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert list(df.columns) == [c[0] for c in res.description]
    assert got == expected


def test_approximate_quantiles_are_within_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    df = reports.approx_reporting_delay_quantiles(spark, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW notifications AS SELECT * FROM read_parquet('{folder}/notifications.parquet')")
    from caselens.jobs import sql as S
    delay = f"({S.read_date('dt_notific')}) - ({S.read_date('dt_sin_pri')})"
    exact = {r[0]: (r[1], r[2]) for r in con.execute(
        f"SELECT sg_uf_not, quantile_disc(d, 0.5), quantile_disc(d, 0.9) FROM "
        f"(SELECT sg_uf_not, {delay} AS d FROM notifications) WHERE d >= 0 GROUP BY 1").fetchall()}
    for r in df.collect():
        e50, e90 = exact[r.sg_uf_not]
        assert abs(r.p50 - e50) <= max(1, 0.05 * abs(e50)) and abs(r.p90 - e90) <= max(1, 0.05 * abs(e90))


def test_approximate_distinct_and_frequent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW notifications AS SELECT * FROM read_parquet('{folder}/notifications.parquet')")
    exact = dict(con.execute("SELECT sg_uf_not, count(DISTINCT nu_notific) FROM notifications GROUP BY 1").fetchall())
    for r in reports.approx_distinct_keys_by_state(spark, folder).collect():
        assert abs(r.distinct_keys - exact[r.sg_uf_not]) <= 0.05 * exact[r.sg_uf_not]
    from caselens.jobs import sql as S
    code = S.strip("co_mun_res")
    counts = dict(con.execute(f"SELECT {code}, count(*) FROM notifications WHERE co_mun_res IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.co_mun_res: r.approx_rows for r in reports.approx_frequent_municipalities(spark, folder).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(v - counts[c]) <= 0.001 * n for c, v in got.items())
