"""Placings, records, ages, revisions, affiliations and retention, each compared with a
plain-Python version that goes through the raw rows one by one."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from racelake.plans import jobs
from racelake.schemas import FEED_COLUMNS

import model
import rules


@pytest.fixture(scope="module", params=["odd_dir", "mid_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def raw(folder):
    return model.rows(folder, "race_results")


@pytest.fixture(scope="module")
def kept(raw):
    return [(r, k) for r in raw for k in [model.kept(r)] if k is not None]


def plain(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value


def bag(rows):
    return Counter(tuple(map(plain, r)) for r in rows)


def gender(r):
    return "Male" if r["athlete_gender"] == "M" else "Female"


def matching(k):
    return (k[0][1], k[1][1]) in {("km", "h"), ("h", "km")}


def low(value):
    """Sorts None before every value."""
    return (value is not None, value if value is not None else 0)


@pytest.fixture(scope="module")
def finishers(kept):
    """{(event_name, start, size, unit): {(athlete, gender): best value}}"""
    editions = defaultdict(dict)
    for r, k in kept:
        if matching(k) and r["event_name"] is not None and r["athlete_id"] is not None:
            (size, unit), (value, _), start, *_ = k
            best, who = editions[r["event_name"], start, size, unit], (r["athlete_id"], gender(r))
            best[who] = value if who not in best else (min if unit == "km" else max)(best[who], value)
    return editions


def better(unit, one, other):
    return one < other if unit == "km" else one > other


def test_edition_placings(spark, folder, finishers):
    want = []
    for edition, best in finishers.items():
        for (athlete, sex), value in best.items():
            ahead = [s for (_, s), v in best.items() if better(edition[3], v, value)]
            want.append((*edition, athlete, sex, value, 1 + len(ahead), 1 + ahead.count(sex), len(best)))
    assert bag(jobs.edition_placings(spark, folder).collect()) == bag(want) and want


def test_record_progression(spark, folder, finishers):
    kinds = defaultdict(list)
    for (name, start, size, unit), best in finishers.items():
        for (athlete, sex), value in best.items():
            kinds[size, unit, sex].append((start, name, athlete, value))
    want = []
    for (size, unit, sex), rows in kinds.items():
        pick, record = (min if unit == "km" else max), None
        for day in sorted({r[0] for r in rows}):
            best = pick(r[3] for r in rows if r[0] == day)
            if record is None or better(unit, best, record):
                want += [(size, unit, sex, *r, record) for r in rows if r[0] == day and r[3] == best]
                record = best
    assert bag(jobs.record_progression(spark, folder).collect()) == bag(want) and want


@pytest.fixture(scope="module")
def kept_once(kept):
    """Kept results without copies, with their first landing."""
    first = {}
    for r, k in kept:
        row = tuple(r[c] for c in FEED_COLUMNS)
        if row not in first or r["loaded_at"] < first[row][0]:
            first[row] = r["loaded_at"], r, k
    return [v for v in first.values() if matching(v[2])]


def test_performance_by_age(spark, folder, kept_once):
    groups = defaultdict(list)
    for _, r, k in kept_once:
        age = int(r["year_of_event"] - r["athlete_year_of_birth"])
        groups[(*k[0], gender(r), age // 5 * 5)].append(k[1][0])
    found = jobs.performance_by_age(spark, folder).collect()
    assert {tuple(r)[:4] for r in found} == groups.keys() and len(found) == len(groups)
    for r in found:
        values = sorted(groups[tuple(r)[:4]])
        assert (r.results, r.best_performance) == (len(values), values[0] if r.distance_length_type == "km" else values[-1])
        middle, allowed = (len(values) + 1) // 2, max(1, 0.005 * len(values))
        positions = [i for i, v in enumerate(values, 1) if v == r.median_performance]
        assert min(abs(i - middle) for i in positions) <= allowed


def test_edition_revisions(spark, folder, kept_once):
    editions = defaultdict(lambda: defaultdict(list))
    for landed, r, k in kept_once:
        if r["event_name"] is not None:
            editions[r["event_name"], k[2], *k[0]][landed].append(k[1][0])
    found = {tuple(map(plain, r[:5])): r[5:] for r in jobs.edition_revisions(spark, folder).collect()}
    assert len(found) == sum(map(len, editions.values())) > 0
    for edition, landings in editions.items():
        so_far, before = [], None
        for landed in sorted(landings):
            so_far += landings[landed]
            mean = sum(so_far) / len(so_far)
            *counts, average, previous = found[tuple(map(plain, (*edition, landed)))]
            assert counts == [len(landings[landed]), len(so_far)] and average == pytest.approx(mean)
            assert previous is None if before is None else previous == pytest.approx(before)
            before = mean


def test_merged_events(spark, folder, kept):
    races = Counter()
    for r, k in kept:
        name = "unknown" if r["event_name"] is None else rules.event_label(r["event_name"])[0]
        races[model.key(name, k[2].isoformat()), r["event_name"], *k[0], name, k[2]] += 1
    members = Counter(race[0] for race in races)
    want = [(*race, n) for race, n in races.items() if members[race[0]] > 1]
    assert bag(jobs.merged_events(spark, folder).collect()) == bag(want) and want


def test_edition_completeness(spark, folder, raw):
    editions = defaultdict(list)
    for r in raw:
        editions[r["event_name"], r["event_dates"], r["event_distance_length"]].append(r)
    want = []
    for edition, rows in editions.items():
        reported = max((r["event_number_of_finishers"] for r in rows if r["event_number_of_finishers"] is not None), default=None)
        landed = len({r["athlete_id"] for r in rows} - {None})
        want.append((*edition, reported, landed, None if reported is None else reported - landed, max(r["loaded_at"] for r in rows)))
    assert bag(jobs.edition_completeness(spark, folder).collect()) == bag(want)


def test_athlete_affiliations(spark, folder, raw):
    days = defaultdict(dict)
    for r in raw:
        start = r["event_dates"] and rules.date_range(r["event_dates"])[0]
        if start and r["athlete_id"] is not None:
            row = (low(r["loaded_at"]), low(r["athlete_club"]), low(r["athlete_country"]), (r["athlete_club"], r["athlete_country"]))
            at = days[r["athlete_id"]]
            at[start] = max(at.get(start, row), row, key=lambda x: x[:3])
    want = []
    for athlete, at in days.items():
        periods = []
        for day in sorted(at):
            if not periods or periods[-1][1] != at[day][3]:
                periods.append([day, at[day][3], 0])
            periods[-1][2] += 1
        ends = [p[0] - dt.timedelta(days=1) for p in periods[1:]] + [None]
        want += [(athlete, day, end, *both, n) for (day, both, n), end in zip(periods, ends)]
    assert bag(jobs.athlete_affiliations(spark, folder).collect()) == bag(want) and want


def test_athlete_retention(spark, folder, kept):
    years = defaultdict(set)
    for r, _ in kept:
        if r["athlete_id"] is not None:
            years[r["athlete_id"]].add(r["year_of_event"])
    counts = Counter((min(y), year) for y in years.values() for year in y)
    want = [(first, year, n, counts[first, first], n / counts[first, first]) for (first, year), n in counts.items()]
    assert bag(jobs.athlete_retention(spark, folder).collect()) == bag(want) and want


def test_suggest_country_codes(spark, folder, raw):
    names, known = model.lookup(folder), set()
    for table in ("country_codes", "country_codes_old"):
        known |= {r[s].upper() for r in model.rows(folder, table) for s in ("IOC", "ISO", "FIFA") if r[s] is not None}
    codes, supported = defaultdict(set), defaultdict(set)
    for r in raw:
        if r["athlete_country"] is not None:
            code = r["athlete_country"].upper()
            codes[code].add(r["athlete_id"])
            supported[r["athlete_id"]] |= set(names.get(code, ()))
    want = []
    for code, athletes in codes.items():
        if code not in known:
            athletes = athletes - {None}
            votes = Counter(country for a in athletes for country in supported[a])
            ranked = sorted(votes.items(), key=lambda v: (-v[1], v[0].encode()))
            want += [(code, c, n, n / len(athletes), i) for i, (c, n) in enumerate(ranked, 1)] or [(code, None, 0, 0.0, None)]
    assert bag(jobs.suggest_country_codes(spark, folder).collect()) == bag(want) and want
