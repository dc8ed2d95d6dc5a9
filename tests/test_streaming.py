"""Streaming jobs restart from their checkpoint without loss or double counting."""

import os

import pyarrow.parquet as pq
import pytest

from caselens.operators.cleaning import lowercase_columns
from caselens.operators.revisions import latest_per_key
from caselens.plans import reports as R
from caselens.plans.cases import case_frame
from caselens.streaming import feeds as ST
from caselens.streaming.sinks import BatchLog


def split_into_files(src, folder, parts):
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return table


def test_upsert_resumes_and_matches_batch(spark, scratch, data_root):
    src = f"{data_root}/sf0.001/notification_revisions.parquet"
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    table = pq.read_table(src)
    half = table.num_rows // 2
    # Newer snapshots arrive first: rows are sent in reverse snapshot order.
    reversed_rows = table.take(list(range(table.num_rows - 1, -1, -1)))
    pq.write_table(reversed_rows.slice(0, half), f"{incoming}/a.parquet")
    schema = spark.read.parquet(src).schema
    paths = ST.StreamPaths(f"{scratch}/ck", f"{scratch}/out")
    ST.upsert_revisions(ST.file_stream(spark, incoming, schema), paths)
    pq.write_table(reversed_rows.slice(half), f"{incoming}/b.parquet")
    got = ST.upsert_revisions(ST.file_stream(spark, incoming, schema), paths)
    batch = spark.read.parquet(src)
    expected = lowercase_columns(batch).groupBy("nu_notific").agg({"snapshot_at": "max"}).collect()
    latest = {r["nu_notific"]: r["max(snapshot_at)"] for r in expected}
    rows = got.collect()
    assert len(rows) == len(latest)
    assert all(latest[r.nu_notific] == r.snapshot_at for r in rows)


def test_severity_stream_resumes_and_matches_batch(spark, scratch, data_root):
    src = f"{data_root}/sf0.001/notifications.parquet"
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    table = pq.read_table(src)
    # Keep one row per key so every arrival order gives the same cases.
    seen, keep = set(), []
    for i, k in enumerate(table.column("NU_NOTIFIC").to_pylist()):
        if k not in seen:
            seen.add(k)
            keep.append(i)
    table = table.take(keep)
    n = table.num_rows
    pq.write_table(table.slice(0, n // 3), f"{incoming}/a.parquet")
    schema = spark.read.parquet(src).schema
    paths = ST.StreamPaths(f"{scratch}/ck", f"{scratch}/out")
    ST.stream_severity_by_comorbidity(ST.file_stream(spark, incoming, schema), paths)
    pq.write_table(table.slice(n // 3), f"{incoming}/b.parquet")
    # The first file again, under a new name: its keys must not count twice.
    pq.write_table(table.slice(0, n // 3), f"{incoming}/c.parquet")
    got = ST.stream_severity_by_comorbidity(ST.file_stream(spark, incoming, schema, max_files_per_trigger=1), paths)
    batch_df = spark.read.parquet(f"{incoming}/a.parquet", f"{incoming}/b.parquet")
    cases = case_frame(batch_df, ("classi_fin", "uti", "evolucao", *R.P.COMORBIDITIES))
    expected = [tuple(r) for r in R.severity_by_comorbidity(cases).collect()]
    assert [tuple(r) for r in got.collect()] == expected


def test_quarantine_splits_every_row_once(spark, scratch, data_root):
    src = f"{data_root}/odd/notifications.parquet"
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    split_into_files(src, incoming, 3)
    schema = spark.read.parquet(src).schema
    ST.quarantine_bad_rows(ST.file_stream(spark, incoming, schema, max_files_per_trigger=1),
                           f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/ck")
    ok = BatchLog(f"{scratch}/ok").read(spark, schema).count()
    bad = ST.read_quarantine(spark, f"{scratch}/bad")
    total = spark.read.parquet(src).count()
    assert ok + bad.count() == total
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"key", "date"}


def newest(rows):
    return latest_per_key(rows, "k", "batch_id")


def write_batches(spark, log, numbers):
    """Batch n sets key n % 3 to n."""
    for n in numbers:
        log.write(spark.createDataFrame([(n % 3, n)], "k int, v int").coalesce(1), n)


@pytest.mark.parametrize("merge, expected", [
    (None, [(n % 3, n, n) for n in range(12)]),
    (newest, [(0, 9, 9), (1, 10, 10), (2, 11, 11)]),
])
def test_segments_replace_the_batches_they_hold(spark, scratch, merge, expected):
    log = BatchLog(f"{scratch}/log", merge, segment_every=5)
    write_batches(spark, log, range(12))
    found = log.read(spark, "k int, v int")
    assert sorted(map(tuple, (merge(found) if merge else found).collect())) == sorted(expected)
    # Batches 0 to 9 are read from segments, which hold one row per key if they are merged.
    assert not any(f"batch_id={n}/" in f for f in found.inputFiles() for n in range(10))
    assert log.segments(spark)[-1].startswith("0-9-" if merge else "5-9-")
    assert found.count() == (5 if merge else 12)


@pytest.mark.parametrize("merge", [None, newest])
def test_a_stop_while_writing_a_segment_loses_nothing(spark, scratch, merge, monkeypatch):
    log = BatchLog(f"{scratch}/log", merge, segment_every=4)
    write_batches(spark, log, range(4))
    mark = BatchLog._mark

    def stop(self, spark, name):
        if name.startswith("_segments"):
            raise KeyboardInterrupt
        mark(self, spark, name)

    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "_mark", stop)
        with pytest.raises(KeyboardInterrupt):
            write_batches(spark, log, [4])
    values = lambda: sorted(r.v for r in newest(log.read(spark, "k int, v int")).collect())
    assert values() == [2, 3, 4] and not log.segments(spark)
    # The stopped batch runs again, as does the first one after its segment was written.
    write_batches(spark, log, [4, 4, 5, 6, 7, 8])
    assert values() == [6, 7, 8] and len(log.segments(spark)) == (1 if merge else 2)
    assert merge or log.read(spark, "k int, v int").count() == 9


def test_a_stream_goes_on_over_its_segments(spark, scratch, data_root, monkeypatch):
    monkeypatch.setattr(BatchLog.__init__, "__defaults__", (None, 2))
    src = f"{data_root}/sf0.001/notification_revisions.parquet"
    os.makedirs(f"{scratch}/incoming")
    split_into_files(src, f"{scratch}/incoming", 5)
    schema = spark.read.parquet(src).schema
    stream = ST.file_stream(spark, f"{scratch}/incoming", schema, max_files_per_trigger=1)
    found = ST.upsert_revisions(stream, ST.StreamPaths(f"{scratch}/ck", f"{scratch}/out"))
    assert BatchLog(f"{scratch}/out").segments(spark)
    whole = ST.file_stream(spark, f"{scratch}/incoming", schema)
    expected = ST.upsert_revisions(whole, ST.StreamPaths(f"{scratch}/ck2", f"{scratch}/out2"))
    assert found.exceptAll(expected).isEmpty() and found.count() == expected.count()


def test_quarantine_keeps_no_decoded_rows(spark, scratch, monkeypatch):
    kept = []
    frame = type(spark.range(1))
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df) or df)
    rows = spark.createDataFrame([("1", "2024-01-02"), (" ", "2024-01-02"), ("2", "junk")],
                                 "NU_NOTIFIC string, DT_NOTIFIC string")
    rows.write.parquet(f"{scratch}/in")
    ST.quarantine_bad_rows(ST.file_stream(spark, f"{scratch}/in", rows.schema), f"{scratch}/ok", f"{scratch}/bad",
                           f"{scratch}/progress")
    assert {tuple(r) for r in ST.read_quarantine(spark, f"{scratch}/bad").collect()} == {
        (" ", "2024-01-02", "key"), ("2", "junk", "date")}
    assert not kept
