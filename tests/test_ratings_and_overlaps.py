"""Ratings, predictions, related races and club spellings, compared with plain-Python
versions over the raw rows, and on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from racelake.operators import ratings
from racelake.operators.joins import pairs_sharing
from racelake.operators.overlaps import club_spellings
from racelake.operators.ratings import athlete_ratings, predicted_performances
from racelake.plans import jobs
from racelake.session import step_tables

import model

FINISHERS = (
    "event_name string, start_date date, distance_length_value double, distance_length_type string,"
    "athlete_id bigint, athlete_gender string, performance_value double"
)
EARLY, LATE = dt.date(2025, 5, 1), dt.date(2026, 5, 1)


@pytest.fixture(scope="module", params=["odd_dir", "mid_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def solution(rows):
    """Ratings by updating athletes and editions in turn until nothing changes."""
    speed = np.array([math.log(r.distance_length_value / r.performance_value) * (1 if r.distance_length_type == "km" else -1) for r in rows])
    speed -= speed.mean()
    athletes, who = np.unique([r.athlete_id for r in rows], return_inverse=True)
    places = {e: i for i, e in enumerate(dict.fromkeys(tuple(r)[:4] for r in rows))}
    where = np.array([places[tuple(r)[:4]] for r in rows])
    strength, pace = np.zeros(len(athletes)), np.zeros(len(places))
    for _ in range(20_000):
        before = strength
        strength = np.bincount(who, speed - pace[where]) / (np.bincount(who) + 1)
        pace = np.bincount(where, speed - strength[who]) / (np.bincount(where) + 1)
        if np.abs(strength - before).max() < 1e-12:
            break
    editions = Counter(a for a, _ in set(zip(who.tolist(), where.tolist())))
    return {int(a): (math.exp(s), editions[i]) for i, (a, s) in enumerate(zip(athletes, strength))}


def check_ratings(found, rows):
    want = solution(rows)
    assert {r.athlete_id: r.editions for r in found} == {a: n for a, (_, n) in want.items()} and len(found) == len(want)
    for r in found:
        assert r.rating == pytest.approx(want[r.athlete_id][0], rel=2e-4)


def test_athlete_ratings(spark, folder):
    rows = jobs.edition_placings(spark, folder).drop("overall_place", "gender_place", "finishers").collect()
    check_ratings(jobs.athlete_ratings(spark, folder).collect(), rows)


def test_ratings_of_few_rows(spark):
    assert athlete_ratings(spark.createDataFrame([], FINISHERS)).collect() == []
    one = spark.createDataFrame([("A", EARLY, 50.0, "km", 1, "Male", 5.0)], FINISHERS)
    assert [tuple(r) for r in athlete_ratings(one).collect()] == [(1, 1.0, 1)]
    # Made-up results: two editions without a common athlete, and an athlete with two genders.
    rows = [("A", EARLY, 50.0, "km", 1, "Male", 5.0), ("A", EARLY, 50.0, "km", 1, "Female", 6.0), ("B", LATE, 6.0, "h", 2, "Male", 70.0), ("B", LATE, 6.0, "h", 3, "Male", 30.0)]
    frame = spark.createDataFrame(rows, FINISHERS)
    check_ratings(athlete_ratings(frame).collect(), frame.collect())


def test_rating_steps_move_only_sums_of_editions(spark, monkeypatch):
    stored = []

    def kept_in_list(spark, name):
        return lambda rows: stored.append(rows) or step_tables(spark, name)(rows)

    monkeypatch.setattr(ratings, "step_tables", kept_in_list)
    # Made-up results.
    rows = [("A", EARLY, 50.0, "km", 1, "Male", 5.0), ("A", EARLY, 50.0, "km", 2, "Male", 6.0), ("B", LATE, 6.0, "h", 2, "Male", 70.0)]
    athlete_ratings(spark.createDataFrame(rows, FINISHERS))
    assert len(stored) > 1
    for step in stored:
        plan = step._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        assert "athlete_id" not in step.columns and "Exchange hashpartitioning(athlete_id" not in plan


def test_predictions_beat_the_median(spark, mid_dir):
    day = dt.date(2026, 1, 1)
    rows = jobs.edition_placings(spark, mid_dir).collect()
    earlier = defaultdict(list)
    for r in rows:
        if r.start_date < day:
            earlier[r.distance_length_value, r.distance_length_type, r.athlete_gender].append(r.performance_value)
    found = jobs.predict_performance(spark, mid_dir).collect()
    assert Counter(tuple(r)[:7] for r in found) == Counter(tuple(r)[:7] for r in rows if r.start_date >= day)
    errors, usual = [], []
    for r in found:
        assert 0 < r.predicted_performance < math.inf
        values = earlier[r.distance_length_value, r.distance_length_type, r.athlete_gender]
        if values:
            errors.append(abs(r.predicted_performance / r.performance_value - 1))
            usual.append(abs(np.median(values) / r.performance_value - 1))
    assert len(errors) > 1000 and np.median(errors) < 0.9 * np.median(usual)


def test_predictions_without_a_past(spark):
    def predict(rows):
        return {r.athlete_id: r.predicted_performance for r in predicted_performances(spark.createDataFrame(rows, FINISHERS)).collect()}

    past = [("A", EARLY, 50.0, "km", 1, "Male", 5.0), ("A", EARLY, 50.0, "km", 2, "Male", 5.0), ("B", EARLY, 100.0, "km", 3, "Male", 12.0)]
    new = [
        ("A", LATE, 50.0, "km", 9, "Male", 7.0), ("A", LATE, 200.0, "km", 1, "Female", 7.0),
        ("A", LATE, 1e300, "km", 8, "Female", 7.0), ("C", LATE, 6.0, "h", 7, "Male", 50.0),
    ]
    found = predict(past + new)
    assert found == predict(past + [(*r[:6], 3.0) for r in new])
    assert found[9] == pytest.approx(5.0) and found[1] == pytest.approx(12.0 * 12 / 5)
    assert 0 < found[8] < math.inf and found[7] is None
    assert predict(past) == {} and set(predict(new).values()) == {None}


def by_athlete(rows, column):
    groups = defaultdict(set)
    for r in rows:
        if r["athlete_id"] is not None and r[column] is not None:
            groups[r["athlete_id"]].add(r[column])
    return groups, Counter(value for values in groups.values() for value in values)


def test_related_races(spark, folder):
    starts, sizes = by_athlete(model.rows(folder, "race_results"), "event_name")
    shared = Counter(pair for races in starts.values() for pair in combinations(sorted(races), 2))
    related = defaultdict(list)
    for (a, b), n in shared.items():
        for one, other in ((a, b), (b, a)):
            related[one].append((-n / (sizes[a] + sizes[b] - n), other.encode(), other, n))
    want = {(race, other, i, n, -s) for race, others in related.items() for i, (s, _, other, n) in enumerate(sorted(others)[:10], 1)}
    found = jobs.related_races(spark, folder).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def spellings(rows):
    clubs, sizes = by_athlete(rows, "athlete_club")
    shared = Counter(pair for names in clubs.values() for pair in combinations(sorted(names, key=str.encode), 2))
    want = set()
    for (a, b), n in shared.items():
        apart = edits(*(" ".join(filter(None, name.split(" "))).lower() for name in (a, b)))
        if apart <= 2:
            club, variant = (a, b) if sizes[a] >= sizes[b] else (b, a)
            want.add((club, variant, apart, n, sizes[club], sizes[variant]))
    return want


def test_club_spellings(spark, folder):
    found = jobs.club_spellings(spark, folder).collect()
    want = spellings(model.rows(folder, "race_results"))
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_spellings_of_odd_names(spark):
    names = ["LG Süd", "lg  süd ", "LG Sud", "LG 🏃🏃", "LG 🏃", "", " ", "A", "ABCD", "\tA", "LG Süd"]
    rows = [{"athlete_id": i % 2, "athlete_club": name} for name in names for i in range(len(name) + 1)] + [{"athlete_id": None, "athlete_club": "B"}, {"athlete_id": 1, "athlete_club": None}]
    frame = spark.createDataFrame([(r["athlete_id"], r["athlete_club"]) for r in rows], "athlete_id bigint, athlete_club string")
    found = club_spellings(frame).collect()
    assert {tuple(r) for r in found} == spellings(rows) and len(found) == len(spellings(rows)) > 5


@pytest.mark.parametrize("paired", [1, 3, 100])
def test_pairs_of_large_groups(spark, paired):
    members = spark.range(40).select((F.col("id") % 3 * (F.col("id") % 2)).alias("team"), "id")
    teams = defaultdict(list)
    for r in members.collect():
        teams[r.team].append(r.id)
    found = Counter(tuple(r) for r in pairs_sharing(members, "team", "id", paired).collect())
    assert found == Counter(pair for ids in teams.values() for pair in combinations(sorted(ids), 2))
