"""The preview of other cleaning limits, against two marts built in plain Python."""

from collections import Counter

import model
import pytest
from racelake.operators.cleaning import PRESENT_LIMITS, Limits
from racelake.operators.marts import mart_changes
from racelake.plans import jobs
from racelake.plans.gold import build_star
from racelake.plans.silver import silver_results
from racelake.sources import tables as T

KEYS = ["event_name", "event_distance_km", "event_country", "number_of_finishers", "start_date", "end_date"]


def mart(silver):
    rows = model.event_mart(silver, "km", "event_distance_km", "average_time_h")
    return {tuple(r[k] for k in KEYS): (r["average_time_h"], r["average_speed"]) for r in rows}


def test_preview_equals_the_difference_of_two_marts(spark, odd_dir):
    silver = model.silver(odd_dir)
    old = mart(silver)
    new = mart([r for r in silver if 18 <= int(r["year_of_event"] - r["athlete_year_of_birth"]) <= 80])
    want = set()
    for key in old.keys() | new.keys():
        before, after = old.get(key), new.get(key)
        if before != after:
            change = "removed" if after is None else "added" if before is None else "changed"
            (a, b), (c, d) = before or (None, None), after or (None, None)
            want.add((*key, change, a, c, b, d))
    found = jobs.preview_rule_change(spark, odd_dir).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want and len({r.change for r in found}) > 1


def test_rows_of_one_mart_and_null_keys(spark):
    columns = ", ".join(f"{k} {t}" for k, t in zip(KEYS, ["string", "double", "string", "int", "date", "date"])) + ", average_time_h double, average_speed double"
    old = spark.createDataFrame([("a", 50.0, None, None, None, None, 5.0, 10.0), ("b", 50.0, "X", 1, None, None, 5.0, 10.0)], columns)
    new = spark.createDataFrame([("a", 50.0, None, None, None, None, 5.0, 10.0), ("c", 50.0, "X", 1, None, None, 6.0, 8.0)], columns)
    found = {(r.event_name, r.change, r.old_average_time_h, r.new_average_time_h) for r in mart_changes(old, new).collect()}
    assert found == {("b", "removed", 5.0, None), ("c", "added", None, 6.0)}


def test_present_limits_change_nothing(spark, small_dir):
    assert jobs.preview_rule_change(spark, small_dir, PRESENT_LIMITS).count() == 0


@pytest.mark.parametrize("limits", [Limits(above_km=60, oldest=99, top_speed=12), Limits(above_km=10, youngest=30, top_speed=25)])
def test_results_are_cleaned_once_for_both_versions(spark, odd_dir, monkeypatch, limits):
    inputs = T.race_results(spark, odd_dir), T.current_codes(spark, odd_dir), T.historical_codes(spark, odd_dir)
    old, new = (build_star(silver_results(*inputs, limits=each)).mart_distance() for each in (PRESENT_LIMITS, limits))
    want = Counter(map(tuple, mart_changes(old, new).collect()))
    cleaned = []
    monkeypatch.setattr(jobs, "build_silver", lambda *given, **options: cleaned.append(options) or silver_results(*given, **options))
    assert Counter(map(tuple, jobs.preview_rule_change(spark, odd_dir, limits).collect())) == want
    assert want and len(cleaned) == 1
