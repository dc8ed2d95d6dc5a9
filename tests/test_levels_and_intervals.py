"""Seasonal levels beside an independent solver, and intervals beside textbook ones. Rows are made up."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from pyspark.sql import functions as F

from caselens.jobs import outcomes, surveillance
from caselens.operators.intervals import clustered_rates, times_drawn
from caselens.operators.seasonal import seasonal_levels

MONDAYS = [date(2023, 1, 2) + timedelta(weeks=n) for n in range(104)]


def solved(counts):
    """Levels and unusual weeks by numpy's least squares."""
    years = np.array([(d - date(1970, 1, 1)).days for d in MONDAYS]) / 365.25
    terms = np.stack([np.ones(104), years, np.sin(2 * math.pi * years), np.cos(2 * math.pi * years)], 1)
    y, used = np.array(counts, float), np.ones(104, bool)
    for _ in range(2):
        level = terms @ np.linalg.lstsq(terms[used], y[used], rcond=None)[0]
        unusual = y > level + 2 * np.sqrt(np.mean((y - level)[used] ** 2)) + 1e-6
        used = ~unusual
    return np.maximum(level, 0), unusual


def test_levels_are_those_of_least_squares(spark):
    r = random.Random(3)
    groups = {g: [max(0, int(size * (1 + math.sin(n / 8)) + r.gauss(0, 3) + (size * 4 if n in (20, 21, 70) else 0)))
                  for n in range(104)] for g, size in (("a", 10), ("b", 300), ("c", 0))}
    groups["none"], groups["flat"] = [0] * 104, [7] * 104
    rows = [(g, d, n) for g, counts in groups.items() for d, n in zip(MONDAYS, counts)]
    r.shuffle(rows)
    found = {(x.g, x.week): x for x in seasonal_levels(
        spark.createDataFrame(rows, "g string, week date, n long"), "g", "week", "n").collect()}
    assert len(found) == len(rows)
    for g, counts in groups.items():
        levels, unusual = solved(counts)
        assert [found[g, d].level for d in MONDAYS] == pytest.approx(list(levels), abs=1e-5)
        assert [found[g, d].unusual for d in MONDAYS] == list(unusual)
    assert found["b", MONDAYS[20]].unusual and not found["flat", MONDAYS[20]].unusual


def test_a_single_week_is_its_own_level(spark):
    one = spark.createDataFrame([("a", MONDAYS[0], 5)], "g string, week date, n long")
    assert [tuple(r)[3:] for r in seasonal_levels(one, "g", "week", "n").collect()] == [(5.0, False)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_every_state_has_every_week(spark, data_root, size):
    rows = surveillance.excess_cases_by_week(spark, f"{data_root}/{size}").collect()
    states = {r.sg_uf for r in rows}
    assert states and None not in states and len(rows) == 104 * len(states) == len({(r.sg_uf, r.week_start) for r in rows})
    assert {r.week_start for r in rows} == set(MONDAYS)
    assert all(r.excess == pytest.approx(r.cases - r.expected) for r in rows)


def test_numbers_of_draws_have_mean_and_variance_one(spark):
    n = spark.range(200_000).select(times_drawn("id").alias("n")).agg(F.mean("n"), F.variance("n"), F.max("n")).first()
    assert n[0] == pytest.approx(1, abs=0.01) and n[1] == pytest.approx(1, abs=0.02) and n[2] > 5


def test_intervals_widen_when_cases_of_a_cluster_fare_alike(spark):
    r = random.Random(5)
    rows = []
    for unit in range(400):
        fate = r.random() < 0.3
        rows += [("alone", str(unit), r.random() < 0.3) for _ in range(10)] + [("alike", str(unit), fate)] * 10
    rows += [("one", None, True), ("one", None, None)]
    found = {x.g: x for x in clustered_rates(spark.createDataFrame(rows, "g string, unit string, died boolean"),
                                             "g", "unit", {"death": F.col("died")}).collect()}
    for g, independent in (("alone", 4000), ("alike", 400)):
        x = found[g]
        rate = sum(d for k, _, d in rows if k == g) / 4000
        assert (x.cases, x.clusters, x.death) == (4000, 400, pytest.approx(rate))
        half = 1.96 * math.sqrt(rate * (1 - rate) / independent)
        assert x.death_low == pytest.approx(rate - half, abs=half / 4) and x.death_high == pytest.approx(rate + half, abs=half / 4)
    assert (found["one"].death, found["one"].death_low, found["one"].death_high) == (0.5, 0.5, 0.5)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_rates_lie_within_their_intervals(spark, data_root, size):
    folder = f"{data_root}/{size}"
    found = {r.sg_uf: r for r in outcomes.severity_with_intervals(spark, folder).collect()}
    expected = {r.sg_uf: r for r in outcomes.severity_excess_by_state(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for state, r in found.items():
        assert r.total_casos == expected[state].total_casos and r.taxa_letalidade == pytest.approx(expected[state].taxa_letalidade)
        assert r.taxa_letalidade_low <= r.taxa_letalidade_high
        if r.total_casos >= 30:
            assert r.taxa_letalidade_low <= r.taxa_letalidade <= r.taxa_letalidade_high
