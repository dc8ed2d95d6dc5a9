import datetime as dt
import math

from pyspark.sql import functions as F

from caselens.functions import (
    age_band, cap_bucket, count_true, decode, decode_flag, normalize, parse_date, read_double,
    read_int, utc_date, week_start)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.o for r in df.select("i", expr(F.col("v")).alias("o")).orderBy("i").collect()]


def test_parse_date_accepts_listed_layouts(spark):
    good = ["2024-03-05", "2024-03-05 23:10:00", "2024-03-05T23:10:00.123", "2024-03-05T23:10:00.123456",
            "05/03/2024", "05/03/2024 23:10:00"]
    assert one_col(spark, good, parse_date) == [dt.date(2024, 3, 5)] * len(good)


def test_parse_date_rejects_everything_else(spark):
    bad = ["2024-02-30", "2024", "2024-03-05 junk", "", " 2024-03-05", "2024-03-05 ", "00/00/0000",
           "n/a", "2024-3-5", "2024-03-05 24:00:00", "2024-03-05T10:00:00.1234567", "0000-01-01", None]
    assert one_col(spark, bad, parse_date) == [None] * len(bad)


def test_parse_date_keeps_date_input(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 2),)], "d date")
    assert df.select(parse_date(F.col("d"), df.schema["d"].dataType).alias("o")).first().o == dt.date(2023, 1, 2)


def test_read_int(spark):
    vals = ["12", " 12 ", "-3", "+4", "12.0", "1e2", "2147483648", "", "x", None, "-2147483648"]
    assert one_col(spark, vals, read_int) == [12, 12, -3, 4, None, None, None, None, None, None, -2147483648]


def test_read_double(spark):
    out = one_col(spark, ["31.5", "1e2", "NaN", "31,5", "", " 2.5 ", "1d", None], read_double)
    assert out[0] == 31.5 and out[1] == 100.0 and math.isnan(out[2])
    assert out[3:] == [None, None, 2.5, None, None]


def test_decode_flag_is_exact(spark):
    vals = ["1", "2", "9", "0", " 1", "1.0", "2 ", "S", None]
    assert one_col(spark, vals, decode_flag) == [True, False] + [None] * 7


def test_normalize_strips_unicode_whitespace(spark):
    vals = ["\tA\n", " A ", "ÓBITO", "  ", "​A"]
    assert one_col(spark, vals, normalize) == ["a", "a", "óbito", "", "​a"]


def test_decode_unmapped_is_null(spark):
    book = {"1": "Cura", "2": "Óbito"}
    assert one_col(spark, ["2", "9", "7", None, " 2"], lambda c: decode(c, book)) == ["Óbito", None, None, None, None]


def test_age_band_boundaries(spark):
    rows = [(16, "3"), (200, "1"), (None, "2"), (17, "3"), (59, "3"), (60, "3"), (None, "3"), (5, None), (-1, "3")]
    df = spark.createDataFrame(rows, "a int, u string")
    got = [r.b for r in df.select(age_band("a", "u").alias("b")).collect()]
    assert got == ["pediatrico"] * 3 + ["adulto"] * 2 + ["idoso"] * 3 + ["pediatrico"]


def test_age_band_optional_unknown_label(spark):
    df = spark.createDataFrame([(None, "3"), (5, None), (70, "3")], "a int, u string")
    got = [r.b for r in df.select(age_band("a", "u", unknown_label="desconhecido").alias("b")).collect()]
    assert got == ["desconhecido", "desconhecido", "idoso"]


def test_count_true_and_cap_bucket(spark):
    rows = [(None, None, None), (True, True, None), (True, True, True), (False, None, True)]
    df = spark.createDataFrame(rows, "a boolean, b boolean, c boolean")
    out = df.select(count_true(["a", "b", "c"]).alias("n")).select("n", cap_bucket("n", 3).alias("k")).collect()
    assert [(r.n, r.k) for r in out] == [(0, "0"), (2, "2"), (3, "3+"), (1, "1")]


def test_utc_date_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2025-01-06 02:30:00 UTC' AS t")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(utc_date("t").alias("d")).first().d == dt.date(2025, 1, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_week_start_is_monday(spark):
    days = [dt.date(2024, 6, d) for d in range(2, 10)]  # Sunday 2 June to Sunday 9 June
    out = one_col(spark, days, week_start, "date")
    assert out == [dt.date(2024, 5, 27)] + [dt.date(2024, 6, 3)] * 6 + [dt.date(2024, 6, 3)]
