"""The cleaned layer, the dimensions and the marts against the Python model."""

from __future__ import annotations

from collections import Counter

import pytest

from racelake.plans import jobs
from racelake.schemas import SILVER_COLUMNS

import model


def canon(v):
    return round(v, 9) if isinstance(v, float) else v


def bag(dicts, columns):
    return Counter(tuple(canon(d[c]) for c in columns) for d in dicts)


def spark_bag(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(canon(r[c]) for c in columns) for r in df.collect())


@pytest.fixture(scope="module", params=["odd_dir", "mid_dir"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, model.silver(folder)


def test_silver_results(spark, case):
    folder, silver = case
    df = jobs.silver_results(spark, folder)
    assert df.columns == SILVER_COLUMNS
    assert spark_bag(df) == bag(silver, SILVER_COLUMNS)


def test_dimensions(spark, case):
    folder, silver = case
    ev, da, at = model.dims(silver)
    for got, want in ((jobs.dim_event(spark, folder), ev), (jobs.dim_date(spark, folder), da), (jobs.dim_athlete(spark, folder), at)):
        assert spark_bag(got) == bag(want, got.columns)


def test_event_marts(spark, case):
    folder, silver = case
    got = jobs.mart_distance(spark, folder)
    assert spark_bag(got) == bag(model.event_mart(silver, "km", "event_distance_km", "average_time_h"), got.columns)
    got = jobs.mart_length(spark, folder)
    assert spark_bag(got) == bag(model.event_mart(silver, "h", "event_length_h", "average_distance_km"), got.columns)


def test_athlete_year_mart(spark, case):
    folder, silver = case
    got = jobs.mart_athlete_year(spark, folder)
    assert spark_bag(got) == bag(model.athlete_year_mart(silver), got.columns)


def test_fact_is_silver_projection(spark, case):
    folder, silver = case
    got = jobs.fct_result(spark, folder)
    want = [
        dict(
            result_id=r["result_id"], event_id=r["event_id"], date_id=r["date_id"], athlete_id=r["athlete_id"],
            performance_value=r["performance_value"], performance_type=r["performance_type"],
            athlete_average_speed=r["athlete_avg_speed"], age_category=r["athlete_age_category"],
            athlete_club=r["athlete_club"],
        )
        for r in silver
    ]
    assert spark_bag(got) == bag(want, got.columns)
