"""Results worked out by hand or by plain Python. All rows here are made up for the tests."""

from datetime import date, datetime, timezone
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caselens.functions import plain_name
from caselens.jobs import etl, history, outcomes, places, profiles, refresh
from caselens.operators.epidemiology import matched_rates
from caselens.operators.itemsets import frequent_sets
from caselens.operators.names import nearest_names
from caselens.operators.periods import periods_of
from caselens.operators.quality import DataQualityError
from caselens.operators.release import coarsen_places
from caselens.plans import preset as P
from caselens.plans.history import VALUES, extend_history, published_states, read_history
from caselens.sources.tables import TableNotFoundError, read_table

CASE = {"HOSPITAL": "1", "CLASSI_FIN": "5", "TP_IDADE": "3", "NU_IDADE_N": "70"}


def write(folder, rows, name="notifications", columns=(), times=()):
    columns = columns or sorted({c for r in rows for c in r})
    pq.write_table(pa.table({c: pa.array([r.get(c) for r in rows], pa.timestamp("us", "UTC") if c in times else pa.string())
                             for c in columns}), f"{folder}/{name}.parquet")


def test_outcome_curves_count_open_cases_while_they_are_followed(spark, scratch):
    stay = lambda n, code, end, start="2024-12-21": {
        **CASE, "NU_NOTIFIC": str(n), "DT_INTERNA": start, "EVOLUCAO": code, "DT_EVOLUCA": end}
    write(scratch, [stay(1, "2", "2024-12-22"), stay(2, "1", "2024-12-23"), stay(3, None, None, "2024-12-30"),
                    stay(4, "1", "2024-12-23"), stay(5, "3", "2024-12-23"), stay(6, "2", "2025-01-09"),
                    stay(7, "2", "2024-12-01"), stay(8, "2", "junk"), stay(9, "2", "2025-01-02", "2025-01-01")])
    found = [tuple(r) for r in outcomes.stay_outcome_curves(spark, scratch).orderBy("day").collect()]
    assert found == [("idoso", 1, 6, pytest.approx(1 / 6), 0.0),
                     ("idoso", 2, 4, pytest.approx(1 / 6), pytest.approx(5 / 6 * 2 / 4))]


def test_matched_rates_average_over_all_ways_to_pair_cases(spark):
    rows = [("a", 1, True, True), ("a", 1, False, True), ("a", 1, False, False), ("a", 1, False, False),
            ("a", None, True, True), ("a", None, True, False), ("a", None, False, None),
            ("a", 2, True, True), ("a", 3, None, True), ("b", 1, True, True), (None, 1, None, None)]
    df = spark.createDataFrame(rows, "g string, s int, vaccinated boolean, died boolean")
    found = matched_rates(df, "g", F.col("vaccinated"), ["s"], {"died": F.col("died")}).collect()
    # Group a has one pair in stratum 1 and one where the stratum is NULL.
    assert {r.g: tuple(r)[1:] for r in found} == {
        "a": (2, 4, pytest.approx((1 + 1 / 2) / 2), pytest.approx((1 / 3 + 0) / 2)), "b": (0, 1, None, None),
        None: (0, 0, None, None)}


def test_sets_are_those_of_counting_every_subset(spark):
    baskets = [list("abc"), list("ab"), list("abcd"), list("bc"), list("a"), [], list("aab"), list("dcba"), list("cd")]
    df = spark.createDataFrame([(b, "a" in b and len(b) > 3) for b in baskets], "items array<string>, big boolean")
    for least in (1, 2, 3, 10):
        expected = {}
        for b in baskets:
            for n in range(2, 5):
                for s in combinations(sorted(set(b)), n):
                    count, big = expected.get(s, (0, 0))
                    expected[s] = count + 1, big + ("a" in b and len(b) > 3)
        found = frequent_sets(df, "items", least, {"big": F.col("big")}).collect()
        assert {tuple(r["items"]): (r["rows"], r["big"]) for r in found} == {s: c for s, c in expected.items() if c[0] >= least}
    assert frequent_sets(df.limit(0), "items", 1, {"big": F.col("big")}).count() == 0


def test_condition_sets_join_flags_and_free_text(spark, scratch):
    flags = {f.upper(): None for f in P.COMORBIDITY_SECTION}
    both = {**CASE, **flags, "ASMA": "1", "MORB_DESC": "HAS; asma"}
    write(scratch, [{**both, "NU_NOTIFIC": str(i), "UTI": "1" if i < 4 else "2", "EVOLUCAO": "2" if i < 2 else "3"} for i in range(10)]
          + [{**both, "NU_NOTIFIC": f"x{i}", "ASMA": " 1", "MORB_DESC": "has/gota"} for i in range(9)])
    assert [tuple(r) for r in outcomes.frequent_condition_sets(spark, scratch).collect()] == [(["asma", "has"], 10, 0.4, 0.2)]


def test_misspelt_names(spark):
    known = spark.createDataFrame([("PE", "São  Bento", "1"), ("PE", "Sao Bente", "2"), ("PE", "Olinda", "3"), ("SP", "Olinda", "4"),
                                   ("PE", "Ipu", "5")], "uf string, name string, code string").withColumn("name", plain_name("name"))
    asked = [("PE", " são bento "), ("PE", "SAO BENT"), ("PE", "olnida"), ("PE", "Olindá"), ("SP", "Olimda"),
             ("PE", "Olxxxa"), (None, "Olinda"), ("PE", None), ("PE", "I"), ("PE", "São\tBento")]
    names = spark.createDataFrame(asked, "uf string, name string").withColumn("name", plain_name("name"))
    found = {(r.uf, r["name"]): (r.code, r.distance) for r in nearest_names(names, known, "uf", "name", "code", 2).collect()}
    assert found == {("PE", "SAO BENTO"): ("1", 0), ("PE", "OLNIDA"): ("3", 2), ("PE", "OLINDA"): ("3", 0),
                     ("SP", "OLIMDA"): ("4", 1), ("PE", "I"): ("5", 2)}


def test_places_get_coarser_until_enough_rows_agree(spark):
    rows = [("a", "r", "u", "x")] * 5 + [("b", "r", "u", "x")] * 3 + [("c", "r", "u", "x")] * 2 + [("a", "r", "u", None)] * 2 + [
        ("d", "s", "u", None)] * 3 + [("d", "s", "u", "y")] * 4
    df = spark.createDataFrame(rows, "city string, region string, state string, sex string")
    found = coarsen_places(df, {"city": "city", "region": "region", "state": "state"}, ["sex"], 5).groupBy(
        "level", "place", "sex").count().collect()
    assert {tuple(r) for r in found} == {("city", "a", "x", 5), ("region", "r", "x", 5), ("state", "u", None, 5)}


def test_release_holds_only_groups_of_five(spark, data_root):
    for folder in ("sf0.01", "odd"):
        cases = places.publish_deidentified_cases(spark, f"{data_root}/{folder}")
        groups = cases.groupBy("nivel", "lugar", "grupo_risco", "cs_sexo").count()
        assert groups.filter("count < 5").count() == 0 and groups.count() > 0
    assert cases.columns == ["nivel", "lugar", "grupo_risco", "cs_sexo", "uti", "classi_fin", "evolucao"]


SNAPSHOTS = [datetime(2025, 1, day, 3, tzinfo=timezone.utc) for day in (6, 13, 20)]


def state(key, at, outcome, uti="2"):
    return {"NU_NOTIFIC": key, "SNAPSHOT_AT": at, "EVOLUCAO": outcome, "HOSPITAL": "1", "UTI": uti, "CLASSI_FIN": "5"}


def test_history_is_extended_without_touching_ended_periods(spark, scratch):
    one, two, three = SNAPSHOTS
    rows = [state("a", None, "9"), state("a", one, None), state("a", two, "1"), state("a", three, "2"), state(None, None, "1"),
            state("b", two, "1"), state("b", two, "1"), state("b", three, "1"), state("c", None, "2", "x"), state("c", three, "2", "1"),
            state(None, three, "2")]
    schema = "nu_notific string, snapshot_at timestamp, evolucao string, hospital string, uti string, classi_fin string"
    frame = lambda some: published_states(spark.createDataFrame([tuple(r.values()) for r in some], schema))
    whole = lambda df: sorted(((r[0] or "", str(r[1]), str(r[2]), r[4], r[5]) for r in df.collect()), key=str)
    for at in (None, one, two, three, three, two):    # a snapshot given again changes nothing
        extend_history(frame([r for r in rows if r["SNAPSHOT_AT"] == at]), scratch)
    stored = read_history(spark, scratch)
    assert whole(stored) == whole(periods_of(frame(rows), "nu_notific", "snapshot_at", VALUES))
    of_a = sorted((r for r in stored.collect() if r.nu_notific == "a"), key=lambda r: r.valid_from or datetime.min)
    assert [r.evolucao for r in of_a] == [None, "Cura", "Óbito"]
    assert [r.valid_to for r in of_a] == [r.valid_from for r in of_a[1:]] + [None]
    assert stored.filter("valid_to IS NULL").count() == 4


def test_history_of_the_test_feeds(spark, data_root):
    for folder in ("sf0.001", "odd"):
        periods = refresh.notification_history(spark, f"{data_root}/{folder}")
        keys = history.upsert_revisions(spark, f"{data_root}/{folder}").select("nu_notific").distinct().count()
        assert periods.filter("valid_to IS NULL").count() == keys == periods.select("nu_notific").distinct().count()


def test_refresh_publishes_sound_tables_only(spark, data_root, scratch):
    from caselens.jobs.common import REVISIONS, lowered
    feed, snapshots = (lowered(spark, f"{data_root}/sf0.001", *name) for name in ((), (REVISIONS,)))
    target, quarantine = f"{scratch}/table", f"{scratch}/quarantine"
    refresh.refresh(feed, snapshots, target, quarantine)
    first = sorted(map(tuple, etl.reports_of(spark, target).collect()))
    rows = read_table(spark, target).count()
    assert read_table(spark, quarantine).filter("trim(nu_notific) != ''").count() == 0
    padded = feed.withColumn(P.KEY, F.concat(F.lit(" "), P.KEY, F.lit(" ")))
    refresh.refresh(feed.union(padded), snapshots, target, quarantine)
    assert sorted(map(tuple, etl.reports_of(spark, target).collect())) == first and read_table(spark, target).count() == rows

    def fails(curated):
        raise DataQualityError("made up")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(refresh, "enforce", fails)
        with pytest.raises(DataQualityError):
            refresh.refresh(feed.limit(5), snapshots.limit(0), target, quarantine)
    assert read_table(spark, target).count() == rows


def test_reports_need_a_stored_table(spark, scratch):
    with pytest.raises(TableNotFoundError):
        etl.reports_of(spark, f"{scratch}/nothing")


def test_stored_schemas_of_known_files(spark, scratch):
    pq.write_table(pa.table({"NU_NOTIFIC": ["1"], "When": pa.array([date(2024, 1, 1)]), "n": pa.array([1], pa.int32())}),
                   f"{scratch}/notifications.parquet")
    pq.write_table(pa.table({"nu_notific": pa.array([1], pa.int64()), "X": pa.array([0.5])}), f"{scratch}/notifications_prior.parquet")
    found = {tuple(r)[:4] for r in history.scan_parquet(spark, scratch).collect()}
    assert found == {("notifications", 1, "NU_NOTIFIC", "string"), ("notifications", 2, "When", "date"),
                     ("notifications", 3, "n", "int"), ("notifications_prior", 1, "nu_notific", "bigint"),
                     ("notifications_prior", 2, "X", "double")}


def test_rows_per_stored_state_code(spark, scratch):
    write(scratch, [{"SG_UF_NOT": v} for v in ("PE", "PE", " PE", "pe", None, None, None, "")])
    assert {tuple(r) for r in profiles.group_count_feed(spark, scratch).collect()} == {
        ("PE", 2), (" PE", 1), ("pe", 1), (None, 3), ("", 1)}
