"""One extreme value changes its own row only: never other rows, never the job's end."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from racelake.functions.csv_text import split_fields
from racelake.functions.keys import plain_number
from racelake.functions.parsing import average_speed
from racelake.operators.marts import mart_distance


def test_line_of_very_many_quoted_fields_is_split(spark):
    lines = [('"a,b",' * 100_000 + "c",), ('x,"y ""z"", w",',)]
    found = spark.createDataFrame(lines, "line string").select(split_fields("line").alias("f")).select(F.size("f"), F.get("f", F.lit(1))).collect()
    assert [tuple(r) for r in found] == [(100_001, '"a,b"'), (3, '"y ""z"", w"')]


def test_any_character_may_stand_in_a_line(spark):
    # Made-up lines with the characters that mark field ends while a line is split.
    lines = ['a\uffffb,"c,\uffffe",\ufffft,', "\uffff", "\uffffe,x"]
    found = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string").select("i", split_fields("line").alias("f")).collect()
    assert [r.f for r in sorted(found)] == [["a\uffffb", '"c,\uffffe"', "\ufffft", ""], ["\uffff"], ["\uffffe", "x"]]


@pytest.mark.parametrize("size, unit, performance, speed", [(50.0, "km", 1e-9, 5e10), (6.0, "h", 60.327, 10.054), (50.0, "km", 1e31, 0.0), (50.0, "km", 4.0, 12.5)])
def test_speed_of_any_size(spark, size, unit, performance, speed):
    row = spark.createDataFrame([(size, unit, performance)], "s double, u string, p double").select(average_speed("s", "u", "p")).first()
    assert row[0] == pytest.approx(speed)


def test_numbers_are_written_without_exponents(spark):
    numbers = {
        1980.0: "1980.0", 19800101.0: "19800101.0", 12345678.25: "12345678.25", 0.0001: "0.0001", None: None, 0.0: "0.0",
        1e7: "10000000.0", 1.5e7: "15000000.0", 1e21: "1000000000000000000000.0", -1.5e22: "-15000000000000000000000.0",
        1e-20: "0.00000000000000000001", -1.5e-5: "-0.000015", 123456789.5: "123456789.5", 1.0000005e7: "10000005.0",
    }
    rows = spark.createDataFrame([(n,) for n in numbers], "n double").select("n", plain_number("n").alias("t")).collect()
    assert {r.n: r.t for r in rows} == numbers


def test_marts_take_an_enormous_time(spark):
    fact = [(1, 1, 4.0, 12.5), (1, 1, 1e31, 0.0), (2, 1, 5.0, 10.0), (2, 1, 5.01, 9.98)]
    facts = spark.createDataFrame(fact, "event_id long, date_id long, performance_value double, athlete_average_speed double")
    events = spark.createDataFrame([(i, f"race {i}", 50.0, "km", "X", 3) for i in (1, 2)], "event_id long, event_name string, distance_length_value double, distance_length_type string, event_country string, number_of_finishers int")
    day = date(2020, 1, 1)
    dates = spark.createDataFrame([(1, day, day)], "date_id long, start_date date, end_date date")
    found = {r.event_name: (r.average_time_h, r.average_speed) for r in mart_distance(facts, events, dates).collect()}
    assert found == {"race 1": (pytest.approx(5e30), 6.25), "race 2": (5.01, 9.99)}
