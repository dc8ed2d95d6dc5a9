import os

import pytest

from caselens.plans import curate as X
from caselens.sources.tables import (
    VERSIONS, TableNotFoundError, committed_versions, load_audit, read_table, replace_table, sql_over_table,
    write_version)


def test_replace_never_accumulates(spark, scratch):
    df = spark.range(10)
    target = f"{scratch}/t"
    replace_table(df, target)
    replace_table(df, target)
    assert read_table(spark, target).count() == 10
    assert len(committed_versions(spark, target)) == 2


def test_uncommitted_leftovers_are_never_read(spark, scratch):
    target = f"{scratch}/t"
    replace_table(spark.range(5), target)
    # Rows of a write that stopped before its commit marker, named to sort last.
    spark.range(100).write.parquet(f"{target}/{VERSIONS}/99999999999999999999-stopped")
    assert read_table(spark, target).count() == 5


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(TableNotFoundError):
        read_table(spark, f"{scratch}/absent")


def test_failed_write_keeps_previous_table(spark, scratch):
    target = f"{scratch}/t"
    replace_table(spark.range(3), target)
    bad = spark.range(10).selectExpr("raise_error('boom') AS x")
    with pytest.raises(Exception):
        replace_table(bad, target)
    assert read_table(spark, target).count() == 3


def test_failed_write_of_several_parts_leaves_none(spark, scratch):
    target = f"{scratch}/t"
    with pytest.raises(Exception):
        write_version({"good": spark.range(3), "bad": spark.range(3).selectExpr("raise_error('boom') AS x")}, target)
    assert os.listdir(f"{target}/{VERSIONS}") == [] and committed_versions(spark, target) == []


def test_each_year_is_written_from_its_own_rows(spark, scratch, data_root, monkeypatch):
    feed = spark.read.parquet(f"{data_root}/sf0.001/notifications.parquet")
    read = {}

    def write(parts, target):
        read.update({name: df.inputFiles() for name, df in parts.items()})
        return write_version(parts, target)

    monkeypatch.setattr(X, "write_version", write)
    # The earlier year lacks a column and holds no hospitalised rows in one case.
    for year, earlier in ((2022, feed.drop("OBSERVA")), (2023, feed.filter("HOSPITAL = '2'"))):
        found = dict(map(tuple, X.load_years({year: earlier, 2024: feed}, f"{scratch}/years").collect()))
        assert found[2024] > 0 and found.get(year, 0) == (found[2024] if year == 2022 else 0)
        assert all(f"curated-stage-{y}-" in f for y in (year, 2024) for f in read[f"feed_year={y}"])
    stored = read_table(spark, f"{scratch}/years")
    assert stored.columns[-1] == "feed_year" and dict(stored.dtypes)["feed_year"] == "int"


def test_load_audit_counts_rows_columns_files(spark, scratch):
    spark.range(0, 100, 1, 4).selectExpr("id", "id * 2 AS y").write.parquet(f"{scratch}/a")
    a = load_audit(spark, f"{scratch}/a").first()
    size = sum(os.path.getsize(os.path.join(f"{scratch}/a", f)) for f in os.listdir(f"{scratch}/a")
               if f.endswith(".parquet"))
    assert (a.rows, a.columns, a.bytes) == (100, 2, size)


def test_sql_over_table_with_cte_and_parameters(spark, scratch):
    target = f"{scratch}/t"
    replace_table(spark.range(10), target)
    out = sql_over_table(spark, {"nums": target},
                         "WITH big AS (SELECT id FROM nums WHERE id >= :low) SELECT count(*) AS n FROM big",
                         {"low": 7})
    assert out.first().n == 3


def test_load_twice_equals_once(spark, scratch, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/notifications.parquet")
    target = f"{scratch}/curated"
    first = X.load(feed, target).audit.first()
    second = X.load(feed, target).audit.first()
    assert (first.rows, first.columns) == (second.rows, second.columns)
    assert read_table(spark, target).count() == first.rows


def test_reports_reuse_table_built_from_unchanged_source(spark, scratch, data_root):
    import shutil
    source = f"{scratch}/feed.parquet"
    shutil.copy(f"{data_root}/sf0.001/notifications.parquet", source)
    target = f"{scratch}/curated"
    X.ensure_loaded(spark, source, target)
    first = committed_versions(spark, target)
    X.ensure_loaded(spark, source, target)
    assert committed_versions(spark, target) == first
    # A rewritten source file is a new source: the table is rebuilt.
    spark.read.parquet(f"{data_root}/sf0.001/notifications.parquet").limit(50).write.mode("overwrite").parquet(
        f"{scratch}/feed2.parquet")
    X.ensure_loaded(spark, f"{scratch}/feed2.parquet", target)
    assert len(committed_versions(spark, target)) == 2
