"""Plan shape: no Python evaluation in job plans, filters reach the Parquet scan,
and reports read only the columns they use."""

import pytest

from caselens.jobs import feed, history, profiles, reports

JOBS = [feed.parse_dates, feed.decode_flags, feed.filter_cohort, feed.deduplicate_feed,
        profiles.duplicate_key_report, profiles.code_distribution, profiles.unknown_municipality_codes,
        reports.severity_by_comorbidity, reports.severity_by_age_band, reports.cases_by_municipality,
        reports.approx_age_quantiles, reports.approx_frequent_municipalities,
        history.upsert_revisions, history.icu_census_by_day, history.late_revision_report]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, data_root, job):
    plan = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cohort_filter_is_pushed_to_the_scan(spark, data_root):
    plan = plan_text(feed.filter_cohort(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(CLASSI_FIN,5)" in plan


def test_report_reads_only_its_columns(spark, data_root):
    plan = plan_text(reports.severity_by_age_band(spark, f"{data_root}/sf0.001"))
    scanned = plan.split("FileScan parquet [", 1)[1].split("]", 1)[0]
    assert sorted(f.split("#")[0] for f in scanned.split(",")) == sorted(
        ["NU_NOTIFIC", "HOSPITAL", "CLASSI_FIN", "CO_MUN_RES", "NU_IDADE_N", "TP_IDADE", "UTI", "EVOLUCAO", "DT_DIGITA"])


def test_frequent_municipalities_use_a_scalar_subquery(spark, data_root):
    plan = plan_text(reports.approx_frequent_municipalities(spark, f"{data_root}/sf0.001"))
    assert "Subquery" in plan
