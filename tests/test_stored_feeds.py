"""Feeds stored as folders, loads of changing sources, and tables that outlive a program.
All rows here are made up for the tests."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caselens.functions import parse_date
from caselens.jobs import etl, history, profiles, reports, streams
from caselens.plans import curate as X
from caselens.sources.tables import TableNotFoundError, built_from, load_audit, source_fingerprint

COLUMNS = """NU_NOTIFIC HOSPITAL CLASSI_FIN UTI EVOLUCAO DT_NOTIFIC DT_DIGITA DT_ENTUTI DT_SAIDUTI SG_UF SG_UF_NOT
CO_MUN_RES NU_IDADE_N TP_IDADE""".split()
FEED = [
    ("1", "1", "5", "1", "2", "2024-01-01", "2024-01-03", "2024-01-05", "2024-01-07", " pe", "PE", " 261160", "70", "3"),
    ("2", "1", "5", "1", None, "2024-01-01", "2024-01-05", "2024-01-07", "junk", "PE", "pe ", "261160", "30", "3"),
    ("3", "1", "5", "2", "1", "2024-01-02", "2024-01-01", "2024-01-06", None, None, None, "999999", "5", "3"),
    ("4", "2", "5", "1", "2", "02/01/2024", "2024-01-12", "2024-01-06", None, "SP", "SP", None, "5", "3"),
    ("5", "1", "4", "1", "9", "2024-01-02", "2024-01-02", "2024-01-06", "2024-01-01", None, "SP", None, "5", "3"),
]


def write(path, columns, rows, types=None):
    pq.write_table(pa.table({c: pa.array([r[i] for r in rows], (types or {}).get(c, pa.string()))
                             for i, c in enumerate(columns)}), path)


@pytest.fixture()
def feed(scratch):
    write(f"{scratch}/notifications.parquet", COLUMNS, FEED)
    write(f"{scratch}/municipalities.parquet", ["CO_MUNICIPIO", "NO_MUNICIPIO", "SG_UF", "CO_REGIONAL", "NO_REGIONAL"],
          [("261160", "Town", "PE", "1", "Coast")])
    return scratch


def rows(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


@pytest.mark.parametrize("text", ["2024-03-05\n", "05/03/2024\r\n", "2024-03-05\u0085", "2024-03-05 ", "2024-03-05 "])
def test_text_after_a_date_spoils_it(spark, text):
    df = spark.createDataFrame([(text,), (text[:10],)], "d string")
    assert [r[0] is None for r in df.select(parse_date("d")).collect()] == [True, False]


@pytest.mark.parametrize("job", ["stream_upsert_revisions", "stream_weekly_cases", "stream_severity_by_comorbidity",
                                 "stream_quarantine_bad_rows"])
def test_streams_read_folders_and_resume(spark, scratch, data_root, job):
    name = "notification_revisions" if job == "stream_upsert_revisions" else "notifications"
    table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
    whole, parts = f"{scratch}/whole", f"{scratch}/parts/{name}.parquet"
    os.makedirs(whole)
    os.makedirs(parts)
    pq.write_table(table, f"{whole}/{name}.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{parts}/part-0.parquet")
    run = getattr(streams, job)
    first = run(spark, f"{scratch}/parts", f"{scratch}/progress").count()
    pq.write_table(table.slice(half), f"{parts}/part-1.parquet")
    found = rows(run(spark, f"{scratch}/parts", f"{scratch}/progress"))
    assert first > 0 and found == rows(run(spark, whole))


def test_load_audit_counts_files_without_rows(spark, scratch):
    os.makedirs(f"{scratch}/t")
    write(f"{scratch}/t/a.parquet", ["x"], [("1",), ("2",)])
    write(f"{scratch}/t/b.parquet", ["x"], [])
    size = sum(os.path.getsize(f"{scratch}/t/{f}") for f in "a.parquet b.parquet".split())
    assert tuple(load_audit(spark, f"{scratch}/t").first()) == (2, 1, size)


def test_source_changed_during_a_load_is_loaded_again(spark, scratch, data_root, monkeypatch):
    source, target = f"{scratch}/feed", f"{scratch}/curated"
    table = pq.read_table(f"{data_root}/sf0.001/notifications.parquet")
    os.makedirs(source)
    pq.write_table(table, f"{source}/a.parquet")
    load = X.load

    def and_more_arrives(*args):
        result = load(*args)
        pq.write_table(table.slice(0, 5), f"{source}/b.parquet")
        return result

    monkeypatch.setattr(X, "load", and_more_arrives)
    X.run_etl(spark, source, target)
    assert not built_from(spark, target, source_fingerprint(spark, source))


def test_published_table_is_found_later_and_missing_one_is_an_error(spark, data_root):
    from caselens.sources.parquet import table_path
    with pytest.raises(TableNotFoundError):
        etl.published_cases(spark, "/never/published")
    data = f"{data_root}/sf0.001"
    published = rows(etl.publish_curated_table(spark, data))
    assert published == rows(etl.published_cases(spark, table_path(data, "notifications")))
    assert published == rows(etl.publish_curated_table(spark, data))


def test_no_year_loses_a_column_that_another_keeps(spark, scratch, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/notifications.parquet")
    share = lambda n: feed.selectExpr("* except (OBSERVA)", f"if(pmod(hash(*), 10) < {n}, 'text', null) AS OBSERVA")
    X.load_years({2023: share(2), 2024: share(4)}, f"{scratch}/years")
    from caselens.sources.tables import read_table
    held = read_table(spark, f"{scratch}/years").groupBy("feed_year").agg({"observa": "count"}).collect()
    assert len(held) == 2 and all(r[1] > 0 for r in held)


def test_icu_occupancy_by_state(spark, feed):
    assert rows(history.icu_occupancy_by_state(spark, feed)) == [
        ("2024-01-05", "PE", "1"), ("2024-01-06", "None", "1"), ("2024-01-06", "PE", "1"), ("2024-01-07", "PE", "2")]


def test_typing_delay_by_state(spark, feed):
    assert rows(reports.typing_delay_by_state(spark, feed)) == [("PE", "2.0", "4.0"), ("SP", "0.0", "10.0")]


def test_severity_by_municipality_name(spark, feed):
    assert rows(reports.severity_by_municipality_name(spark, feed)) == [
        ("261160", "Town", "Coast", "adulto", "1", "1.0", "0.0"), ("261160", "Town", "Coast", "idoso", "1", "1.0", "1.0"),
        ("999999", "None", "None", "pediatrico", "1", "0.0", "0.0")]


def test_report_history_by_snapshot(spark, feed):
    from datetime import datetime, timezone
    at = [datetime(2025, 1, d, tzinfo=timezone.utc) for d in (6, 13)]
    write(f"{feed}/notification_revisions.parquet", [*COLUMNS[:5], "SNAPSHOT_AT"],
          [("2", "1", "5", "1", "2", at[0]), ("9", "1", "5", "2", "1", at[0]), ("2", "1", "4", "1", "2", at[1]),
           ("4", "2", "5", "1", "2", at[1])], {"SNAPSHOT_AT": pa.timestamp("us", "UTC")})
    found = [tuple(r)[1:] for r in history.report_history_by_snapshot(spark, feed).orderBy("snapshot_at").collect()]
    assert found == [(3, 1, 2 / 3, 1 / 3), (4, 0, 0.5, 0.5), (3, 0, 1 / 3, 1 / 3)]


def test_null_profile_and_repeated_keys(spark, feed):
    write(f"{feed}/notifications.parquet", COLUMNS, [*FEED, FEED[0], ("1", *FEED[1][1:]), (None, *FEED[1][1:])])
    profile = {r.column_name: (r.null_count, r.row_count) for r in
               profiles.null_profile_feed(spark, feed).collect()}
    assert profile["nu_notific"] == (1, 8) and profile["evolucao"] == (3, 8)
    assert rows(profiles.duplicate_key_report(spark, feed)) == [("1", "3", "2")]
