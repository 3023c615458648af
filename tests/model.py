"""A row-at-a-time Python model of the cleaned layer, the star schema and the marts,
used as the brute-force side of the pipeline tests. Slow, plain and literal."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import xxhash

import rules


def key(*parts: str) -> int:
    h = xxhash.xxh64("||".join(parts).encode("utf-8"), seed=42).intdigest()
    signed = h - (1 << 64) if h >= (1 << 63) else h
    return abs(signed)


def rows(folder: str, table: str):
    t = pq.read_table(f"{folder}/{table}.parquet")
    cols = t.column_names
    data = t.to_pydict()
    return [dict(zip(cols, vals)) for vals in zip(*[data[c] for c in cols])]


def lookup(folder: str):
    pairs = set()
    for table in ("country_codes", "country_codes_old"):
        for r in rows(folder, table):
            for system in ("IOC", "ISO", "FIFA"):
                code = r[system].upper() if r[system] is not None else None
                if r["Country"] is None or r["Country"] == "NA" or code is None or code == "NA":
                    continue
                pairs.add((r["Country"], code))
    names = defaultdict(list)
    for country, code in pairs:
        names[code].append(country)
    return names


def number_text(x):
    if x is None:
        return "0.0"
    return repr(float(x)) if isinstance(x, float) else str(x)


def kept(r):
    """Parsed values of a raw row that passes every rule, else None."""
    if not rules.matching_units(r["event_distance_length"], r["athlete_performance"]):
        return None
    size = rules.race_size(r["event_distance_length"])
    if size is None or not ((size[1] == "km" and size[0] > 42) or size[1] == "h"):
        return None
    perf = rules.performance(r["athlete_performance"])
    if perf is None:
        return None
    if r["event_dates"] is None:
        return None
    start, end = rules.date_range(r["event_dates"])
    if start is None or end is None:
        return None
    age = rules.age(r["year_of_event"], r["athlete_year_of_birth"])
    if age is None or not 10 <= age <= 95:
        return None
    if not rules.consistent(r["athlete_gender"], r["athlete_age_category"]):
        return None
    if not (size[0] > 0 and perf[0] > 0):
        return None
    speed = rules.speed(size[0], size[1], perf[0])
    if speed is None or speed > 20:
        return None
    return size, perf, start, end, speed


def silver(folder: str):
    names = lookup(folder)
    out = []
    for r in rows(folder, "race_results"):
        k = kept(r)
        if k is None:
            continue
        (size_value, size_unit), (perf_value, perf_unit), start, end, speed = k
        label = r["event_name"]
        if label is None:
            name, event_countries = "unknown", ["unknown"]
        else:
            name, code = rules.event_label(label)
            event_countries = names.get(code) or ["unknown"]
        athlete_countries = names.get(r["athlete_country"]) or ["unknown"]
        gender = "Male" if r["athlete_gender"] == "M" else "Female"
        date_id = key(start.isoformat(), end.isoformat())
        event_id = key(name, start.isoformat())
        for ec in event_countries:
            for ac in athlete_countries:
                athlete_id = key(
                    number_text(r["athlete_id"]),
                    number_text(r["athlete_year_of_birth"]),
                    "male" if r["athlete_gender"] == "M" else "female",
                    ac.strip(" ").lower(),
                )
                out.append(
                    dict(
                        year_of_event=r["year_of_event"],
                        event_number_of_finishers=r["event_number_of_finishers"],
                        athlete_club=r["athlete_club"] if r["athlete_club"] is not None else "unknown",
                        athlete_year_of_birth=r["athlete_year_of_birth"],
                        athlete_gender=gender,
                        athlete_age_category=r["athlete_age_category"],
                        athlete_id=athlete_id,
                        distance_length_value=size_value,
                        distance_length_type=size_unit,
                        performance_value=perf_value,
                        performance_type=perf_unit,
                        name_of_event=name,
                        start_date=start,
                        end_date=end,
                        athlete_avg_speed=speed,
                        event_country=ec,
                        athlete_country_name=ac,
                        date_id=date_id,
                        event_id=event_id,
                        result_id=key(str(athlete_id), str(event_id)),
                    )
                )
    return out


def _order_key(values):
    # NULL lowest, then the value itself.
    return tuple((v is not None, v if v is not None else 0) for v in values)


def dimension(silver_rows, key_col, attrs, renames):
    best = {}
    for r in silver_rows:
        vals = [r[a] for a in attrs]
        cand = (r["date_id"], *vals)
        k = r[key_col]
        if k not in best or _order_key(cand) > _order_key(best[k]):
            best[k] = cand
    return [dict({key_col: k}, **{renames.get(a, a): v for a, v in zip(attrs, c[1:])}) for k, c in best.items()]


def dims(silver_rows):
    ev = dimension(
        silver_rows, "event_id",
        ["name_of_event", "distance_length_value", "distance_length_type", "event_country", "event_number_of_finishers"],
        {"name_of_event": "event_name", "event_number_of_finishers": "number_of_finishers"},
    )
    da = dimension(silver_rows, "date_id", ["year_of_event", "start_date", "end_date"], {})
    at = dimension(
        silver_rows, "athlete_id", ["athlete_year_of_birth", "athlete_gender", "athlete_country_name"],
        {"athlete_year_of_birth": "year_of_birth", "athlete_country_name": "athlete_country"},
    )
    return ev, da, at


def mean2(values):
    total = sum(Decimal(repr(v)) for v in values)
    return float((total / Decimal(len(values))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def event_mart(silver_rows, unit, size_name, measure_name):
    ev, da, _ = dims(silver_rows)
    ev = {e["event_id"]: e for e in ev}
    da = {d["date_id"]: d for d in da}
    groups = defaultdict(lambda: ([], []))
    for r in silver_rows:
        e, d = ev[r["event_id"]], da[r["date_id"]]
        if e["distance_length_type"] != unit:
            continue
        g = (e["event_name"], e["distance_length_value"], e["event_country"], e["number_of_finishers"], d["start_date"], d["end_date"])
        groups[g][0].append(r["performance_value"])
        groups[g][1].append(r["athlete_avg_speed"])
    return [
        dict(zip(["event_name", size_name, "event_country", "number_of_finishers", "start_date", "end_date"], g),
             **{measure_name: mean2(p), "average_speed": mean2(s)})
        for g, (p, s) in groups.items()
    ]


def athlete_year_mart(silver_rows):
    _, da, at = dims(silver_rows)
    da = {d["date_id"]: d for d in da}
    at = {a["athlete_id"]: a for a in at}
    out = set()
    for r in silver_rows:
        a, d = at[r["athlete_id"]], da[r["date_id"]]
        age = float(d["year_of_event"] - a["year_of_birth"])
        if 10 <= age <= 95:
            out.add((r["athlete_id"], a["year_of_birth"], a["athlete_gender"], d["year_of_event"], age))
    return [dict(athlete_id=i, birth_year=b, athlete_gender=g, athlete_age=age) for i, b, g, _, age in out]
