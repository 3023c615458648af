"""Star-schema invariants: unique dimension keys, no orphan facts, one fact row per
silver row, and the same results whatever the input partitioning."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from racelake.plans.gold import build_star
from racelake.plans.silver import silver_results
from racelake.sources import tables as T


def test_star_invariants(spark, odd_dir):
    raw = T.race_results(spark, odd_dir)
    codes, old = T.current_codes(spark, odd_dir), T.historical_codes(spark, odd_dir)
    silver = silver_results(raw, codes, old)
    star = build_star(silver)
    for dim, key in ((star.dim_event, "event_id"), (star.dim_date, "date_id"), (star.dim_athlete, "athlete_id")):
        assert dim.groupBy(key).count().filter(F.col("count") > 1).count() == 0
        assert star.fact.join(dim, key, "left_anti").count() == 0
    assert star.fact.count() == silver.count()

    reshuffled = silver_results(raw.repartition(5, "event_name").sortWithinPartitions("athlete_id"), codes, old)
    assert Counter(map(tuple, reshuffled.collect())) == Counter(map(tuple, silver.collect()))
    mart = build_star(reshuffled).mart_distance()
    assert Counter(map(tuple, mart.collect())) == Counter(map(tuple, star.mart_distance().collect()))
