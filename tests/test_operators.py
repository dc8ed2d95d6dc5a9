import pytest
from pyspark.sql import functions as F

from caselens.operators import cleaning as C
from caselens.operators import quality as Q
from caselens.operators.dedup import deduplicate
from caselens.operators.profiling import drop_sparse_columns, null_profile


def test_lowercase_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`DT_Event` int, `A B` int")
    assert C.lowercase_columns(df).columns == ["dt_event", "a b"]


def test_lowercase_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "A int, b int").toDF("A", "a")
    with pytest.raises(C.ColumnCollisionError):
        C.lowercase_columns(df)


def test_select_columns_by_prefix_type_and_name(spark):
    df = spark.createDataFrame([("x", 1, "y", "z")], "dt_a string, n int, sg_b string, other string")
    assert C.select_columns(df, prefixes=("dt_", "dose_")) == ["dt_a"]
    assert C.select_columns(df, prefixes=("zz_",)) == []
    from pyspark.sql import types as T
    assert C.select_columns(df, types=(T.IntegerType,), names=["other"]) == ["n", "other"]


def test_categories_survive_normalisation(spark):
    df = spark.createDataFrame([(" PE ", "2", " Txt ")], "sg_x string, evolucao string, note string")
    df = C.decode_codes(C.mark_categories(df), {"evolucao": {"2": "Óbito"}})
    out = C.normalize_text(df).first()
    assert out.sg_x == " PE " and out.evolucao == "Óbito" and out.note == "txt"


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([(" A ",), ("b",)], "t string")
    once = C.normalize_text(df)
    assert once.collect() == C.normalize_text(once).collect()


def test_filters(spark):
    df = spark.createDataFrame([(True, "5", "261160"), (False, "5", "261160"), (None, "5", None)],
                               "h boolean, c string, m string")
    assert C.filter_flag(df, "h").count() == 1
    assert C.filter_cohort(df, {"c": "5", "m": "261160"}).count() == 2


def test_deduplicate_keeps_whole_rows_and_one_null_key(spark):
    rows = [("a", "1", "x"), ("a", "2", "y"), ("a", "1", "x"), (None, "3", "z"), (None, "4", "w"), ("b", None, "q")]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    out = deduplicate(df, ["k"]).collect()
    assert len(out) == 3
    assert {tuple(r) for r in out} <= set(rows)
    by_key = {r.k: r for r in out}
    assert (by_key["a"].v, by_key["a"].w) == ("1", "x")


def test_deduplicate_does_not_depend_on_partitioning(spark):
    rows = [(f"k{i % 7}", str(i % 5), str(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    a = sorted(map(tuple, deduplicate(df.repartition(1), ["k"]).collect()))
    b = sorted(map(tuple, deduplicate(df.repartition(13), ["k"]).collect()))
    assert a == b


def test_deduplicate_plan_has_partial_limit_and_one_shuffle(spark):
    df = spark.createDataFrame([("a", "1")], "k string, v string")
    plan = deduplicate(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "WindowGroupLimit" in plan


def test_null_profile_counts_only_null(spark):
    df = spark.createDataFrame([("", None), (" ", "x"), (None, "y")], "a string, b string")
    got = {r.column_name: (r.null_count, r.row_count, r.null_pct) for r in null_profile(df).collect()}
    assert got["a"] == (1, 3, pytest.approx(100 / 3)) and got["b"] == (1, 3, pytest.approx(100 / 3))


def test_sparse_boundary_and_protection(spark):
    rows = [(None if i < 7 else "v", None if i < 8 else "v", None) for i in range(10)]
    df = spark.createDataFrame(rows, "seven string, eight string, renal string")
    res = drop_sparse_columns(df, 70.0, ["renal"])
    assert res.kept == ("seven", "renal")
    assert [name for name, _ in res.dropped] == ["eight"]
    assert res.frame.columns == ["seven", "renal"]


def test_sparse_keeps_all_on_empty_input(spark):
    df = spark.createDataFrame([], "a string, b string")
    res = drop_sparse_columns(df, 70.0)
    assert res.kept == ("a", "b")
    assert all(r.null_pct is None for r in res.report.collect())


def test_checks_match_edge_values(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    assert Q.check_unique(keys, "k").first().violations == 2
    assert Q.check_not_null(keys, "k").first().violations == 2
    flags = spark.createDataFrame([(True,), (False,), (None,)], "h boolean")
    r = Q.check_predicate(flags, "hospital_true", F.col("h")).first()
    assert (r.violations, r.violations_with_null) == (1, 2)
    vals = spark.createDataFrame([("Cura",), ("cura",), (None,)], "e string")
    out = Q.check_accepted_values(vals, {"e": ["Cura", "Óbito", None]}).collect()
    assert [(r.column_name, r.value, r.rows) for r in out] == [("e", "cura", 1)]


def test_quality_suite_one_pass(spark):
    df = spark.createDataFrame([("a", True), ("a", True), (None, False)], "k string, h boolean")
    out = Q.quality_suite(df, {"unique": Q.surplus_keys(F.col("k")), "nulls": Q.null_rows(F.col("k")),
                               "hosp": Q.false_rows(F.col("h"))})
    assert {r.check_name: r.violations for r in out.collect()} == {"unique": 1, "nulls": 1, "hosp": 1}
    assert not Q.suite_passed(out)
    with pytest.raises(Q.DataQualityError):
        Q.enforce(out)


def test_fused_typing_equals_step_by_step(spark):
    rows = [("2024-03-05", " 12 ", "31.5", "1", " PE ", "2", "x"), ("05/03/2024", "x", "31,5", " 1", "sp", "9", None)]
    df = spark.createDataFrame(rows, "dt_a string, n string, f string, fl string, sg_u string, evolucao string, t string")
    book = {"evolucao": {"2": "Óbito"}}
    steps = C.decode_codes(C.mark_categories(C.decode_flags(C.cast_floats(C.cast_integers(
        C.parse_dates(df, prefixes=("dt_",)), ["n"]), ["f"]), ["fl"]), prefixes=("sg_",)), book)
    fused = C.typing_plan(df, date_prefixes=("dt_",), integers=["n"], floats=["f"], flags=["fl"],
                          category_prefixes=("sg_",), code_books=book)
    assert steps.collect() == fused.collect()
    assert [f.metadata for f in steps.schema.fields] == [f.metadata for f in fused.schema.fields]
