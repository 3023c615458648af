"""Marts over the star schema.

Event marts average over result rows. Rather than joining every fact row to the
dimensions, the fact is first reduced to one row per (event_id, date_id) holding exact
decimal sums and a row count; the partial aggregation combines map-side, so the join
and the final grouping see one row per race edition instead of one per finisher, and a
race series with a tenth of all results costs no more than any other.

Sums are exact decimals, so a mean does not depend on the order rows arrive in and a
value on a rounding boundary always rounds the same way (halves away from zero). Where a
value or a sum is too large for the decimal type, the mean is taken from doubles instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact sum type for measures with up to 10 decimals (at most 5 are ever kept).
_SUM_TYPE = "decimal(38,10)"
MART_DECIMALS = 2
AGE_RANGE = (10, 95)


def _measure_sums(value: str, name: str) -> list[Column]:
    """Exact and double sums of a measure, its rows, and whether the exact sum is whole."""
    exact = F.col(value).try_cast(_SUM_TYPE)
    return [
        F.try_sum(exact).alias(f"_{name}_sum"),
        F.sum(value).alias(f"_{name}_double"),
        F.count(value).alias(f"_{name}_rows"),
        ((F.count(exact) == F.count(value)) & (F.try_sum(exact).isNotNull() | (F.count(value) == 0))).alias(f"_{name}_whole"),
    ]


def _merged_sums(name: str) -> list[Column]:
    return [
        F.try_sum(f"_{name}_sum").alias(f"_{name}_sum"),
        F.sum(f"_{name}_double").alias(f"_{name}_double"),
        F.sum(f"_{name}_rows").alias(f"_{name}_rows"),
        F.every(f"_{name}_whole").alias(f"_{name}_whole"),
    ]


def _mean(name: str, decimals: int = MART_DECIMALS) -> Column:
    """sum / count rounded half away from zero, as a double; NULL without a value."""
    total, double, rows, whole = (F.col(f"_{name}_{part}") for part in ("sum", "double", "rows", "whole"))
    exact = F.round(F.try_divide(total, rows.cast("decimal(20,0)")), decimals).cast("double")
    return F.when(whole & total.isNotNull(), exact).otherwise(F.round(F.try_divide(double, rows), decimals))


def _edition_sums(fact: DataFrame) -> DataFrame:
    return fact.groupBy("event_id", "date_id").agg(
        *_measure_sums("performance_value", "perf"), *_measure_sums("athlete_average_speed", "speed")
    )


def _event_mart(fact: DataFrame, events: DataFrame, dates: DataFrame, unit: str, size_name: str, measure_name: str) -> DataFrame:
    keys = ["event_name", size_name, "event_country", "number_of_finishers", "start_date", "end_date"]
    chosen = events.filter(F.col("distance_length_type") == unit).select(
        "event_id",
        "event_name",
        F.col("distance_length_value").alias(size_name),
        "event_country",
        "number_of_finishers",
    )
    per_edition = (
        _edition_sums(fact)
        .join(chosen, "event_id", "inner")
        .join(dates.select("date_id", "start_date", "end_date"), "date_id", "left")
    )
    return (
        per_edition.groupBy(*keys)
        .agg(*_merged_sums("perf"), *_merged_sums("speed"))
        .select(*keys, _mean("perf").alias(measure_name), _mean("speed").alias("average_speed"))
    )


def mart_distance(fact: DataFrame, events: DataFrame, dates: DataFrame) -> DataFrame:
    """Per fixed-distance race edition ('km' events): mean time in hours and mean
    speed of its result rows, each to 2 places."""
    return _event_mart(fact, events, dates, "km", "event_distance_km", "average_time_h")


def mart_length(fact: DataFrame, events: DataFrame, dates: DataFrame) -> DataFrame:
    """Per fixed-time race edition ('h' events): mean distance in km and mean speed."""
    return _event_mart(fact, events, dates, "h", "event_length_h", "average_distance_km")


def mart_athlete_year(fact: DataFrame, athletes: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per athlete and year raced with birth year, gender and age (a double)
    that year; ages outside 10-95 are dropped.

    Fact rows are cut to distinct (athlete_id, date_id) pairs first, which combines
    map-side, so an athlete with many results adds one row per date range.
    """
    athlete_dates = fact.select("athlete_id", "date_id").distinct()
    athlete_years = athlete_dates.join(dates.select("date_id", "year_of_event"), "date_id", "inner").select(
        "athlete_id", "year_of_event"
    )
    aged = (
        athlete_years.distinct()
        .join(athletes.select("athlete_id", F.col("year_of_birth").alias("birth_year"), "athlete_gender"), "athlete_id")
        .withColumn("athlete_age", (F.col("year_of_event") - F.col("birth_year")).cast("double"))
        .filter(F.col("athlete_age").between(*AGE_RANGE))
    )
    return aged.select("athlete_id", "birth_year", "athlete_gender", "athlete_age")


def athlete_career(fact: DataFrame, events: DataFrame, dates: DataFrame) -> DataFrame:
    """Per athlete key: first and last race year, race editions run, result rows,
    kilometres raced in fixed-distance races (each result counts its race's size)
    and best average speed.

    Fact rows are first reduced to one row per (athlete, event, date) with their
    count and best speed, combined map-side; the small date dimension is broadcast
    by the planner when it fits, and the event dimension is joined on its key.
    """
    per_edition = fact.groupBy("athlete_id", "event_id", "date_id").agg(
        F.count(F.lit(1)).alias("_results"), F.max("athlete_average_speed").alias("_best")
    )
    joined = per_edition.join(
        events.select("event_id", "distance_length_value", "distance_length_type"), "event_id", "left"
    ).join(dates.select("date_id", "year_of_event"), "date_id", "left")
    # Sizes carry 2 decimals; summing them as decimals keeps the total exact.
    size = F.col("distance_length_value").cast("decimal(18,2)")
    km = F.when(F.col("distance_length_type") == "km", size * F.col("_results"))
    return joined.groupBy("athlete_id").agg(
        F.min("year_of_event").alias("first_year"),
        F.max("year_of_event").alias("last_year"),
        F.count_distinct("event_id").alias("races"),
        F.sum("_results").alias("results"),
        F.coalesce(F.sum(km), F.lit(0)).cast("double").alias("distance_km"),
        F.max("_best").alias("best_speed"),
    )


def mart_changes(present: DataFrame, planned: DataFrame) -> DataFrame:
    """What differs between two versions of the distance mart: rows whose means changed, and
    rows that only one of them has. NULL keys match NULL."""
    keys = ["event_name", "event_distance_km", "event_country", "number_of_finishers", "start_date", "end_date"]
    means = F.struct("average_time_h", "average_speed")
    both = present.select(*keys, means.alias("_old"), F.lit(None).cast("struct<average_time_h:double,average_speed:double>").alias("_new")).unionByName(
        planned.select(*keys, F.lit(None).cast("struct<average_time_h:double,average_speed:double>").alias("_old"), means.alias("_new"))
    )
    matched = both.groupBy(*keys).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    change = F.when(F.col("_new").isNull(), "removed").when(F.col("_old").isNull(), "added").otherwise("changed")
    return matched.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        *keys,
        change.alias("change"),
        F.col("_old.average_time_h").alias("old_average_time_h"),
        F.col("_new.average_time_h").alias("new_average_time_h"),
        F.col("_old.average_speed").alias("old_average_speed"),
        F.col("_new.average_speed").alias("new_average_speed"),
    )
