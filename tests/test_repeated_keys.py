"""Of the rows that share a key, the one typed in last counts everywhere. Small rows are made up."""

import pytest

from caselens.jobs import etl, profiles, refresh, reports
from caselens.operators import dedup
from caselens.plans import curate
from caselens.plans import preset as P
from caselens.plans.cases import one_row_per_key
from caselens.plans.curate import curate_rows


def test_the_row_typed_in_last_stands_for_its_key(spark):
    columns = "NU_NOTIFIC string, DT_DIGITA string, HOSPITAL string, UTI string, EVOLUCAO string"
    feed = spark.createDataFrame([
        ("a", "2024-03-09", "1", "2", None), ("a", "10/03/2024", "1", "1", "2"), ("a", "junk", "1", "9", "1"),
        ("b", "2024-01-01", "2", "1", "1"), ("b", "2024-01-01", "1", "2", "1"), ("b", None, None, None, None),
        (None, None, "1", None, None), (None, "2024-01-01", "2", None, None)], columns)
    found = {r[0]: tuple(r)[1:] for r in one_row_per_key(feed, ["hospital", "uti"]).collect()}
    assert found == {"a": ("1", "1"), "b": ("1", "2"), None: ("2", None)}


def test_a_feed_that_lacks_the_typing_date_still_gives_one_row_per_key(spark):
    feed = spark.createDataFrame([("a", "2"), ("a", "1"), ("b", None)], "nu_notific string, sg_uf string")
    assert sorted(map(tuple, one_row_per_key(feed, ["sg_uf"]).collect())) == [("a", "1"), ("b", None)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_reports_agree_with_those_of_the_stored_table(spark, data_root, size):
    folder = f"{data_root}/{size}"
    curated = curate_rows(spark.read.parquet(f"{folder}/notifications.parquet"))
    stored = {tuple(r) for r in etl.stored_reports(curated.select(P.KEY, *etl.REPORT_COLUMNS)).collect()}
    direct = {("consulta_1", *r) for r in map(tuple, reports.severity_by_age_band(spark, folder).collect())} | {
        ("consulta_2", *r) for r in map(tuple, reports.severity_by_comorbidity(spark, folder).collect())}
    assert stored == direct


@pytest.mark.parametrize("marks", [dedup.MARKS, 4])
def test_only_rows_that_may_share_a_key_are_compared(spark, monkeypatch, marks):
    monkeypatch.setattr(dedup, "MARKS", marks)
    rows = [(f"k{i}", "x") for i in range(50)] + [("k7", "a"), (None, "b"), (None, "a"), ("", "b")]
    single, repeated = dedup.split_repeated(spark.createDataFrame(rows, "k string, v string"), ["k"])
    apart, together = ([tuple(r) for r in part.collect()] for part in (single, repeated))
    assert sorted(apart + together, key=str) == sorted(rows, key=str)
    must = {("k7", "x"), ("k7", "a"), (None, "b"), (None, "a")}
    assert must <= set(together) and (marks == 4 or must == set(together))


@pytest.fixture()
def compared(monkeypatch):
    """Rows that went on to be compared, and all rows, at each split."""
    seen = []

    def split(df, keys):
        single, repeated = dedup.split_repeated(df, keys)
        seen.append((repeated.count(), df.count()))
        return single, repeated

    for module in (curate, profiles, refresh):
        monkeypatch.setattr(module, "split_repeated", split)
    return seen


def test_curation_compares_only_rows_of_repeated_keys(spark, data_root, compared):
    raw = spark.read.parquet(f"{data_root}/sf0.001/notifications.parquet")
    repeated = raw.groupBy("NU_NOTIFIC").count().filter("count > 1").selectExpr("coalesce(sum(count), 0)").first()[0]
    curate_rows(raw)
    assert compared == [(repeated, raw.count())]


def test_whole_rows_repeat_only_if_every_column_agrees(spark, scratch, compared):
    rows = [("a", None), (None, "a"), ("a", None), ("b", "c"), ("d", "e"), (None, None)]
    for name in ("notifications", "notifications_prior", "notification_revisions"):
        spark.createDataFrame(rows, "x string, y string").write.parquet(f"{scratch}/{name}.parquet")
        rows = rows[1:]
    found = {r[0]: tuple(r)[1:] for r in profiles.exact_duplicate_rows(spark, scratch).collect()}
    assert found == {"notifications": (6, 5, 1), "notifications_prior": (5, 5, 0), "notification_revisions": (4, 4, 0)}
    assert all(some < every for some, every in compared) and len(compared) == 3


def test_a_refresh_compares_only_rows_of_repeated_numbers(spark, scratch, data_root, compared):
    feed, snapshots = (refresh.lowered(spark, f"{data_root}/sf0.001", n) for n in (refresh.CURRENT, refresh.REVISIONS))
    refresh.refresh(feed, snapshots, f"{scratch}/table", f"{scratch}/quarantine")
    assert len(compared) == 1 and compared[0][0] < compared[0][1] / 2
