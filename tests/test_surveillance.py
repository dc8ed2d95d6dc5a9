"""Results worked out by hand. All rows here are made up for the tests."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caselens.jobs import surveillance
from caselens.operators.sketches import add_to_sketches, trailing_distinct
from caselens.sources.tables import read_table

COLUMNS = """NU_NOTIFIC HOSPITAL CLASSI_FIN UTI EVOLUCAO DT_SIN_PRI DT_DIGITA DT_NASC CS_SEXO CO_MUN_RES
MORB_DESC""".split()


def write(folder, name, columns, rows):
    pq.write_table(pa.table({c: pa.array([r.get(c) for r in rows], pa.string()) for c in columns}),
                   f"{folder}/{name}.parquet")


def case(number, **values):
    return {"NU_NOTIFIC": number, "HOSPITAL": "1", **values}


def test_nowcast_applies_the_growth_of_older_weeks(spark, scratch):
    rows = [case("a", DT_SIN_PRI="2024-12-10", DT_DIGITA="2024-12-12"), case("b", DT_SIN_PRI="11/12/2024", DT_DIGITA="2024-12-18"),
            case("c", DT_SIN_PRI="2024-12-24", DT_DIGITA="2024-12-23"), case("d", DT_SIN_PRI="2024-12-24", DT_DIGITA="2025-01-02"),
            case("e", DT_SIN_PRI="2024-12-24", DT_DIGITA="junk"), case("f", HOSPITAL="2", DT_SIN_PRI="2024-12-24", DT_DIGITA="2024-12-24")]
    write(scratch, "notifications", COLUMNS, [*rows, rows[0]])
    found = {r.week_start: tuple(r)[1:] for r in surveillance.nowcast_weekly_cases(spark, scratch).collect()}
    assert len(found) == 52 and min(found) == date(2024, 1, 1) and max(found) == date(2024, 12, 23)
    assert found[date(2024, 12, 9)] == (2, 2.0, 2)
    assert found[date(2024, 12, 23)] == (1, 2.0, 2)
    assert found[date(2024, 12, 16)] == (0, 0.0, 0)


def test_outbreak_alerts_compare_with_the_eight_weeks_before(spark, scratch):
    def cases(week, n, **values):
        return [case(f"{week}-{i}", DT_SIN_PRI=str(date(2024, 1, 1) + timedelta(weeks=week, days=i % 7)),
                     **{"CO_MUN_RES": " 1 ", **values}) for i in range(n)]

    write(scratch, "notifications", COLUMNS, [*cases(0, 5), *cases(1, 4), *cases(9, 6), case("x", CO_MUN_RES="1")])
    write(scratch, "notifications_prior", [c.lower() for c in COLUMNS],
          [{k.lower(): v for k, v in r.items()} for r in cases(-1, 8)])
    found = [tuple(r) for r in surveillance.municipality_outbreak_alerts(spark, scratch).orderBy("week_start").collect()]
    assert found == [("1", date(2024, 1, 1), 5, 1.0, False), ("1", date(2024, 1, 8), 4, 13 / 8, False),
                     ("1", date(2024, 3, 4), 6, 0.5, True)]


def test_episodes_link_numbers_of_one_person(spark, scratch):
    person = {"DT_NASC": "1950-02-03", "CS_SEXO": "2", "CO_MUN_RES": "261160 "}
    write(scratch, "notifications", COLUMNS, [
        case("2", DT_SIN_PRI="2024-03-01", **person), case(" 1", DT_SIN_PRI="2024-03-15", **person),
        case("1", DT_SIN_PRI="2024-03-15", **person), case("3", DT_SIN_PRI="2024-03-30", **person),
        case(" 3", DT_SIN_PRI="2024-03-31", **person), case(" ", DT_SIN_PRI="2024-03-01", **person),
        case("4", DT_SIN_PRI="2024-03-01", **{**person, "CS_SEXO": "9"}),
        case("5", DT_SIN_PRI="2024-03-01", **{**person, "CO_MUN_RES": "999999"})])
    write(scratch, "municipalities", ["CO_MUNICIPIO"], [{"CO_MUNICIPIO": "261160"}])
    assert [tuple(r) for r in surveillance.linked_illness_episodes(spark, scratch).collect()] == [
        (date(1950, 2, 3), "feminino", "261160", date(2024, 3, 1), date(2024, 3, 15), ["1", "2"])]


def test_conditions_in_free_text(spark, scratch):
    covid = {"CLASSI_FIN": "5"}
    write(scratch, "notifications", COLUMNS, [
        case("1", UTI="1", EVOLUCAO="2", MORB_DESC="HAS, has; Tabagismo e DPOC", **covid),
        case("2", UTI="2", EVOLUCAO="3", MORB_DESC="\u200b has / ", **covid),
        case("3", MORB_DESC=None, **covid), case("4", MORB_DESC="has", CLASSI_FIN="4")])
    found = {r[0]: tuple(r)[1:] for r in surveillance.free_text_comorbidities(spark, scratch).collect()}
    assert found == {"has": (2, 0.5, 0.5), "tabagismo": (1, 1.0, 1.0), "dpoc": (1, 1.0, 1.0)}


def test_units_that_fall_silent(spark, scratch):
    columns = ["SG_UF_NOT", "DT_NOTIFIC", "CO_UNI_NOT"]
    report = lambda day, unit, state="PE": dict(zip(columns, (state, day, unit)))
    write(scratch, "notifications_prior", columns, [report("2024-01-01", "a"), report("07/01/2024", " b"),
                                                    report("2024-01-03", None), report("2024-01-03", " ")])
    write(scratch, "notifications", columns, [
        report("2024-01-08", "b", "pe "), report("2024-01-09", "b"), report("2024-01-22", "c"), report("junk", "d"),
        report("2024-02-07", "x", None), report("2024-01-29", "x", None)])
    weeks = [date(2024, 1, 1) + timedelta(7 * n) for n in range(6)]
    expected = [("PE", weeks[0], 2, 0), ("PE", weeks[1], 1, 1), ("PE", weeks[2], 0, 2), ("PE", weeks[3], 1, 2),
                ("PE", weeks[4], 0, 2), ("PE", weeks[5], 0, 1), (None, weeks[4], 1, 0), (None, weeks[5], 1, 0)]
    # Adding the same feeds again changes nothing.
    for _ in range(2):
        found = surveillance.silent_reporting_units(spark, scratch, f"{scratch}/sketches")
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_merged_sketches_come_close_to_exact_counts(spark, scratch):
    rows = spark.range(60_000).selectExpr("'g' AS g", "date_add(date'2024-01-01', int(id % 6) * 7) AS week",
                                          "string(id * 7 % 25000) AS value")
    for half in (rows.filter("hash(value) % 2 = 0"), rows.filter("hash(value) % 2 <> 0")):
        add_to_sketches(half, f"{scratch}/sketches", "g", "week", "value")
    found = {r.week: r for r in trailing_distinct(read_table(spark, f"{scratch}/sketches"), "g", "week", 3).collect()}
    exact = {}
    for r in rows.distinct().collect():
        exact.setdefault(r.week, set()).add(r.value)
    assert found.keys() == exact.keys()
    for week, values in exact.items():
        period = values.union(*(exact.get(week - timedelta(7 * n), ()) for n in (1, 2)))
        assert found[week].in_week == pytest.approx(len(values), rel=0.05)
        assert found[week].in_period == pytest.approx(len(period), rel=0.05)


@pytest.mark.parametrize("job", ["nowcast_weekly_cases", "municipality_outbreak_alerts", "linked_illness_episodes",
                                 "free_text_comorbidities", "silent_reporting_units"])
def test_jobs_read_odd_rows(spark, data_root, job):
    getattr(surveillance, job)(spark, f"{data_root}/odd").collect()
