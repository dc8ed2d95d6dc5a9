import datetime as dt
import random

from caselens.operators.census import daily_census


def brute_force(intervals):
    counts = {}
    for s, e in intervals:
        d = s
        while d <= e:
            counts[d] = counts.get(d, 0) + 1
            d += dt.timedelta(days=1)
    return counts


def test_census_matches_day_by_day_count(spark):
    rng = random.Random(7)
    base = dt.date(2023, 12, 1)
    intervals = []
    for _ in range(300):
        s = base + dt.timedelta(days=rng.randint(0, 90))
        intervals.append((s, s + dt.timedelta(days=rng.choice([0, 0, 1, 3, 10, 40]))))
    intervals.append((dt.date(2021, 6, 1), dt.date(2021, 6, 2)))  # an isolated earlier stay
    df = spark.createDataFrame(intervals, "start date, end date")
    got = {r["day"]: r["count"] for r in daily_census(df).collect()}
    assert got == brute_force(intervals)


def test_census_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "start date, end date")
    assert daily_census(df).count() == 0
