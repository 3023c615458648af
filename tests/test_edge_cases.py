"""Hand-worked cases of the parsing and validation rules, one value at a time."""

from __future__ import annotations

import datetime as dt

import pytest

from racelake.functions import parsing as P
from racelake.operators import cleaning as C

D = dt.date


def one(spark, expr, **values):
    schema = ", ".join(f"{k} {'double' if isinstance(v, float) else 'int' if isinstance(v, int) else 'string'}" for k, v in values.items())
    return spark.createDataFrame([tuple(values.values())], schema).select(expr.alias("x")).first().x


@pytest.mark.parametrize(
    "size, perf, value, unit, hours, speed",
    [
        ("50km", "4:30:15 h", 50.0, "km", 4.50417, 11.101),
        ("50mi", "10:00:00 h", 80.47, "km", 10.0, 8.047),
        ("24h", "180.500 km", 24.0, "h", 180.5, 7.521),
        ("43km", "5:00:00 h", 43.0, "km", 5.0, 8.6),
        ("100km", "5:00:00 h", 100.0, "km", 5.0, 20.0),
        ("56.5km", "7:00:00 h", 56.0, "km", 7.0, 8.0),
        ("50km", "7:30 h", 50.0, "km", 7.50833, 6.659),
        ("50km", "3d 01:00:00 h", 50.0, "km", 3.0, 16.667),
        ("100mi", "1d 02:00:00 h", 160.93, "km", 1.0, 160.93),
        ("100km", "4:59:00 h", 100.0, "km", 4.98333, 20.067),
        ("6h", "60.327 km", 6.0, "h", 60.327, 10.054),
    ],
)
def test_size_performance_speed(spark, size, perf, value, unit, hours, speed):
    row = spark.createDataFrame([(size, perf)], "s string, p string").select(
        P.race_size_value("s").alias("v"), P.race_size_unit("s").alias("u"), P.performance_value("p").alias("h")
    ).withColumn("speed", P.average_speed("v", "u", "h")).first()
    assert (row.v, row.u, row.h, row.speed) == (value, unit, hours, speed)


@pytest.mark.parametrize("perf", ["180,5 km", "5,8 h", "abc", ""])
def test_unreadable_performance(spark, perf):
    assert one(spark, P.performance_value("p"), p=perf) is None


@pytest.mark.parametrize(
    "text, start, end",
    [
        ("06.06.2020", D(2020, 6, 6), D(2020, 6, 6)),
        ("06-06-2020", D(2020, 6, 6), D(2020, 6, 6)),
        ("06.-07.06.2020", D(2020, 6, 6), D(2020, 6, 7)),
        ("30.06.-02.07.2020", D(2020, 6, 30), D(2020, 7, 2)),
        ("31.12.2019-01.01.2020", D(2019, 12, 31), D(2020, 1, 1)),
        ("31.12.-01.01.2020", D(2020, 12, 31), D(2020, 1, 1)),
        ("2020-06-06", None, None),
        ("31.02.2020", None, None),
        ("00.00.2020", None, None),
        ("6.6.2020", None, None),
        ("06.06.2020 ", D(2020, 6, 6), None),
        ("06.06.2020\n", D(2020, 6, 6), None),
        ("06.06.2020\r", D(2020, 6, 6), None),
    ],
)
def test_date_ranges(spark, text, start, end):
    row = spark.createDataFrame([(text,)], "t string").select(P.start_date("t").alias("s"), P.end_date("t").alias("e")).first()
    assert (row.s, row.e) == (start, end)


@pytest.mark.parametrize(
    "label, name, code",
    [
        ("Lake Trail (SWE)", "Lake Trail", "SWE"),
        ("Lake 100 (SWE)", "", "SWE"),
        ("Ultra Umeå (SWE)", "", "SWE"),
        ("Lake Trail (Night) (SWE)", "Lake Trail", "Night"),
        ("Lake Trail", "", ""),
        ("Lake  (abc)", "Lake", "abc"),
    ],
)
def test_event_labels(spark, label, name, code):
    row = spark.createDataFrame([(label,)], "t string").select(P.event_name_part("t").alias("n"), P.event_code_part("t").alias("c")).first()
    assert (row.n, row.c) == (name, code)


@pytest.mark.parametrize(
    "size, perf, kept",
    [("50km", "4:00:00 h", True), ("24h", "180.000 km", True), ("80KM", "5:00:00 h", True), ("50mi", "9:00:00 H", True),
     ("120km/3Etappen", "5:00:00 h", False), ("6d", "600.000 km", False), ("50km", "4:00:00 h ", False), (None, "4:00:00 h", None)],
)
def test_matching_units(spark, size, perf, kept):
    row = spark.createDataFrame([(size, perf)], "s string, p string").select(C.matching_units("s", "p").alias("k")).first()
    assert row.k is kept


@pytest.mark.parametrize(
    "year, birth, kept",
    [(2020, 2010.0, True), (2020, 1925.0, True), (2020, 2011.0, False), (2020, 1924.0, False), (2020, 1193.0, False), (2020, None, None)],
)
def test_plausible_age(spark, year, birth, kept):
    row = spark.createDataFrame([(year, birth)], "year_of_event int, athlete_year_of_birth double").select(C.plausible_age().alias("k")).first()
    assert row.k is kept


@pytest.mark.parametrize(
    "gender, category, ok",
    [("M", "MU23", True), ("F", "W40", True), ("F", "WU23", True), ("F", "F40", True), ("M", "W40", False),
     ("X", "M40", False), ("M", "m40", False), (None, "M40", False), ("M", None, False)],
)
def test_consistent_gender(spark, gender, category, ok):
    row = spark.createDataFrame([(gender, category)], "g string, c string").select(P.is_consistent_gender("g", "c").alias("k")).first()
    assert row.k is ok


def test_fill_unknown_touches_only_null_text(spark):
    df = spark.createDataFrame([(None, "", "NA", None)], "a string, b string, c string, n int")
    assert tuple(C.fill_unknown(df).first()) == ("unknown", "", "NA", None)


def test_clock_with_long_parts_falls_back_exactly(spark):
    # Parts too long for the integer path still read as whole numbers.
    assert one(spark, P.performance_value("p"), p="100000000000:00:00 h") == 100000000000.0
    assert one(spark, P.performance_value("p"), p="1:2:3:4 h") == round((3600 + 120 + 4) / 3600, 5)
