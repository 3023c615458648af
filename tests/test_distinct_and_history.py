"""Streams with state and bounded batches: copies that land late, runs that stop between
writing and committing, and loads in batches of any size, over made-up result files."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from racelake.functions.keys import content_digest
from racelake.operators.star import fct_result
from racelake.plans import jobs
from racelake.plans.silver import silver_results
from racelake.schemas import BRONZE_SCHEMA, CURRENT_CODES_SCHEMA, FEED_COLUMNS, FEED_SCHEMA, HISTORICAL_CODES_SCHEMA

DAY = dt.datetime(2024, 1, 1)


def result(athlete, club="Hill Runners", hours=5):
    """A made-up feed row."""
    return (2020, "06.06.2020", "Lake Trail (ABC)", "50km", 40, f"{hours}:00:00 h", club, "ABC", 1980.0, "M", "M40", "10.0", athlete)


def land(spark, folder, name, day, results, parts=1):
    """A landing file of several Parquet parts."""
    rows = [(*r, name, DAY + dt.timedelta(days=day)) for r in results]
    frame = spark.createDataFrame(rows, BRONZE_SCHEMA).repartition(parts)
    frame.write.mode("append").partitionBy("source_file").parquet(folder)


def forget_last_commit(checkpoint):
    """As if the last run had stopped after writing its last batch and before committing it."""
    last = max((p for p in (checkpoint / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for path in (last, last.with_name(f".{last.name}.crc")):
        path.unlink(missing_ok=True)


def test_digests_are_equal_where_feed_rows_are(spark):
    texts = [(None, ""), ("", None), ("", ""), (None, None), ("a", "b"), ("ab", ""), ("", "ab"), ("1:a", None), ("a ", "b"), ("A", "b")]
    rows = [result(1)[:6] + (club, country, year, *result(1)[9:]) for club, country in texts for year in (0.0, -0.0, None, 1980.5, float("nan"))]
    digests = spark.createDataFrame(rows * 2, FEED_SCHEMA).groupBy(*FEED_COLUMNS).agg(F.collect_set(content_digest(FEED_COLUMNS)).alias("found"))
    found = [r.found for r in digests.collect()]
    assert len(found) == len(texts) * 4 == len({bytes(f[0]) for f in found})
    assert all(len(f) == 1 for f in found)


@pytest.mark.parametrize("job", [jobs.repeated_rows, jobs.performance_by_age])
def test_copies_are_found_without_moving_the_feed_texts(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("athlete_club" in line for line in moved)


@pytest.fixture()
def codes(spark):
    current = [("Abcland", "ABC", "ABC", "ABC"), ("Xyzland", "XYZ", "XYZ", "XYZ")]
    return spark.createDataFrame(current, CURRENT_CODES_SCHEMA), spark.createDataFrame([("Old Abc", "ABC", None, None)], HISTORICAL_CODES_SCHEMA)


def sources_per_batch(checkpoint, table):
    """For every batch of a load, the landing files whose stored parts it read."""
    batches = {}
    for log in (checkpoint / "sources" / "0").iterdir():
        if not log.name.startswith("."):
            for line in log.read_text().splitlines()[1:]:
                entry = json.loads(line)
                batches.setdefault(entry["batchId"], set()).add(entry["path"].split("source_file=")[1].split("/")[0])
    return batches


def current(rows):
    """The latest version of each made-up result, with its first landing."""
    results = {}
    for r in rows:
        if r[12] is not None:
            version = (r[14], r[13], *[(v is not None, v) for i, v in enumerate(r[:12]) if i not in (1, 2, 3)])
            latest, row, first = results.get((*r[1:4], r[12]), (version, r, r[14]))
            results[*r[1:4], r[12]] = (*max((latest, row), (version, r), key=lambda x: x[0]), min(first, r[14]))
    return Counter((*row, first) for _, row, first in results.values())
