"""The star schema over silver: the result fact, three dimensions and the two stars.

Dimensions pick one whole silver row per key: the greatest by date_id, ties broken by
the dimension's attributes in column order (NULL lowest, text in binary order). The
choice is deterministic, so reruns and recomputed partitions give the same table.

Each dimension first drops repeated (key, date_id, attributes) combinations with a
hash aggregate, which combines map-side; only the much smaller distinct set is
shuffled on the key and ranked. A dimension key is never hot: an event key is one
race edition and a date key one date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FACT_COLUMNS


def fct_result(silver: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The nine-column result fact: one row per silver row, repeats kept. `carried` names
    further silver columns to keep."""
    return silver.select(
        "result_id",
        "event_id",
        "date_id",
        "athlete_id",
        "performance_value",
        "performance_type",
        F.col("athlete_avg_speed").alias("athlete_average_speed"),
        F.col("athlete_age_category").alias("age_category"),
        "athlete_club",
        *carried,
    ).select(*FACT_COLUMNS, *carried)


def latest_by_date_key(df: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per key with the attributes of its greatest (date_id, *attributes).

    The first aggregate (hash-based, combined map-side) keeps one row per distinct
    version of a key and counts its rows; the ranking aggregate, which compares
    structs of text and so runs sort-based, then sees those few versions only. The
    count rides along as the struct's last field: versions are distinct on every
    field before it, so it never decides the winner, but it keeps the optimizer from
    dropping the first aggregate as redundant for a max.
    """
    versions = df.groupBy(key, "date_id", *attributes).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = versions.groupBy(key).agg(F.max(F.struct("date_id", *attributes, "_rows")).alias("_top"))
    return ranked.select(key, *[F.col(f"_top.{a}").alias(a) for a in attributes])


def dim_event(silver: DataFrame) -> DataFrame:
    """Event dimension: name, size, unit, host country and finishers per event key."""
    renamed = silver.select(
        "event_id",
        "date_id",
        F.col("name_of_event").alias("event_name"),
        "distance_length_value",
        "distance_length_type",
        "event_country",
        F.col("event_number_of_finishers").alias("number_of_finishers"),
    )
    return latest_by_date_key(
        renamed,
        "event_id",
        ["event_name", "distance_length_value", "distance_length_type", "event_country", "number_of_finishers"],
    )


def dim_date(silver: DataFrame) -> DataFrame:
    """Date dimension: the feed's event year, start and end per date-range key."""
    return latest_by_date_key(silver, "date_id", ["year_of_event", "start_date", "end_date"])


def dim_athlete(silver: DataFrame) -> DataFrame:
    """Athlete dimension: birth year, gender and country per athlete key."""
    renamed = silver.select(
        "athlete_id",
        "date_id",
        F.col("athlete_year_of_birth").alias("year_of_birth"),
        "athlete_gender",
        F.col("athlete_country_name").alias("athlete_country"),
    )
    return latest_by_date_key(renamed, "athlete_id", ["year_of_birth", "athlete_gender", "athlete_country"])


EVENT_ATTRIBUTES = ["event_name", "distance_length_value", "distance_length_type", "event_country", "number_of_finishers"]
DATE_ATTRIBUTES = ["year_of_event", "start_date", "end_date"]
ATHLETE_ATTRIBUTES = ["year_of_birth", "athlete_gender", "athlete_country"]


def event_star(fact: DataFrame, events: DataFrame, dates: DataFrame) -> DataFrame:
    """Every fact row with its event and date attributes (NULL where unmatched)."""
    return (
        fact.join(events, "event_id", "left")
        .join(dates, "date_id", "left")
        .select(*FACT_COLUMNS, *EVENT_ATTRIBUTES, *DATE_ATTRIBUTES)
    )


def athlete_star(fact: DataFrame, athletes: DataFrame, dates: DataFrame) -> DataFrame:
    """Every fact row with its athlete and date attributes (NULL where unmatched)."""
    return (
        fact.join(athletes, "athlete_id", "left")
        .join(dates, "date_id", "left")
        .select(*FACT_COLUMNS, *ATHLETE_ATTRIBUTES, *DATE_ATTRIBUTES)
    )


def results_after_year(fact: DataFrame, events: DataFrame, dates: DataFrame, year: int = 2023) -> DataFrame:
    """Event name and fact columns of editions whose feed year is after `year`.

    The year filter is applied to the date dimension before the join, so only the
    qualifying date keys meet the fact.
    """
    recent = dates.filter(F.col("year_of_event") > year).select("date_id")
    return (
        fact.join(recent, "date_id", "inner")
        .join(events.select("event_id", "event_name"), "event_id", "left")
        .select("event_name", *FACT_COLUMNS)
    )
