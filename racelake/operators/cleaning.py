"""Cleaning steps of the results feed, each a DataFrame -> DataFrame transform.

Filters keep every input column unchanged and drop rows only; parsing steps add typed
columns. All are narrow (no shuffle) and can be chained with DataFrame.transform on
batch or streaming frames alike.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import parsing as P
from ..functions.naming import snake_case

# Columns parsed from one text.
SIZE_PARSERS = {"distance_length_value": P.race_size_value, "distance_length_type": P.race_size_unit}
DATE_PARSERS = {"start_date": P.start_date, "end_date": P.end_date}
LABEL_PARSERS = {"name_of_event": P.event_name_part, "event_country_code": P.event_code_part}

# Thresholds of the validation rules.
ULTRA_MIN_KM = 42  # sizes must exceed a marathon, strictly
AGE_RANGE = (10, 95)  # plausible age at the race, inclusive
MAX_SPEED_KMH = 20  # fastest plausible average speed, inclusive


class Limits(NamedTuple):
    """The thresholds together, to clean by other ones than the present."""

    above_km: float = ULTRA_MIN_KM
    youngest: int = AGE_RANGE[0]
    oldest: int = AGE_RANGE[1]
    top_speed: float = MAX_SPEED_KMH


PRESENT_LIMITS = Limits()


def widest(one: Limits, other: Limits) -> Limits:
    """Limits that keep every row which either of the two keeps."""
    return Limits(
        min(one.above_km, other.above_km), min(one.youngest, other.youngest), max(one.oldest, other.oldest), max(one.top_speed, other.top_speed)
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its snake-case form."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def matching_units(size: str | Column = "event_distance_length", perf: str | Column = "athlete_performance") -> Column:
    """Ignoring case: a distance race (size ends km or mi) timed in hours, or a timed
    race (size ends h) measured in km. NULL when either text is NULL."""
    # Only the last two characters matter, so only they are lower-cased.
    s, p = F.lower(F.substring(P.col(size), -2, 2)), F.lower(F.substring(P.col(perf), -2, 2))
    distance_race = s.isin("km", "mi") & p.endswith("h")
    timed_race = s.endswith("h") & (p == "km")
    return distance_race | timed_race


def keep_matching_units(df: DataFrame) -> DataFrame:
    """Keep rows whose size and performance units belong to the same race type."""
    return df.filter(matching_units())


def ultra_distance(
    value: str | Column = "distance_length_value", unit: str | Column = "distance_length_type", limits: Limits = PRESENT_LIMITS
) -> Column:
    u, v = P.col(unit), P.col(value)
    return ((u == "km") & (v > limits.above_km)) | (u == "h")


def keep_ultra_distance(df: DataFrame, limits: Limits = PRESENT_LIMITS) -> DataFrame:
    """Keep races longer than a marathon and every timed race. Rows must carry the
    parsed size; a size that did not parse is dropped."""
    return df.filter(ultra_distance(limits=limits))


def with_values_once(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add computed columns that are evaluated exactly once per row.

    To push filters down, Catalyst substitutes a projected expression into every
    predicate and join condition that references it, so an expensive expression used
    by several later filters would run several times per row. Columns produced by a
    generator are attributes of its output and are never substituted; a one-element
    inline(array(struct(...))) is such a generator, and costs one evaluation.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in values.items()])
    return df.select("*", F.inline(F.array(packed)))


def with_parsed_text(df: DataFrame, column: str, parsers: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Add one column per parser of a text column, each parsed once per row."""
    return with_values_once(df, {name: parse(column) for name, parse in parsers.items()})


def with_performance(df: DataFrame, perf: str = "athlete_performance") -> DataFrame:
    """Add performance_value (hours or km) and performance_type parsed from the text.
    Parsing runs once per row however many filters then read the value."""
    return with_values_once(
        df, {"performance_value": P.performance_value(perf), "performance_type": P.performance_unit(perf)}
    )


def plausible_age(
    year: str | Column = "year_of_event", birth_year: str | Column = "athlete_year_of_birth", limits: Limits = PRESENT_LIMITS
) -> Column:
    return P.age_at_race(year, birth_year).between(limits.youngest, limits.oldest)


def keep_plausible_age(df: DataFrame, limits: Limits = PRESENT_LIMITS) -> DataFrame:
    """Keep rows whose age at the race is 10 to 95; NULL years drop the row."""
    return df.filter(plausible_age(limits=limits))


def keep_consistent_gender(df: DataFrame) -> DataFrame:
    """Keep rows whose age category agrees with the gender and add gender_label."""
    return df.filter(P.is_consistent_gender("athlete_gender", "athlete_age_category")).withColumn(
        "gender_label", P.gender_label("athlete_gender")
    )


def positive_measures(value: str | Column = "distance_length_value", perf: str | Column = "performance_value") -> Column:
    return (P.col(value) > 0) & (P.col(perf) > 0)


def keep_positive_measures(df: DataFrame) -> DataFrame:
    """Keep rows whose parsed size and performance are both above zero."""
    return df.filter(positive_measures())


def with_average_speed(df: DataFrame) -> DataFrame:
    """Add athlete_avg_speed from the parsed size and performance."""
    return df.withColumn(
        "athlete_avg_speed", P.average_speed("distance_length_value", "distance_length_type", "performance_value")
    )


def plausible_speed(speed: str | Column = "athlete_avg_speed", limits: Limits = PRESENT_LIMITS) -> Column:
    return P.col(speed) <= limits.top_speed


def keep_plausible_speed(df: DataFrame, limits: Limits = PRESENT_LIMITS) -> DataFrame:
    """Keep rows with an average speed of at most 20 km/h (no lower bound)."""
    return df.filter(plausible_speed(limits=limits))


def keep_within(df: DataFrame, limits: Limits) -> DataFrame:
    """Of rows cleaned by wider limits, those that cleaning by these limits keeps."""
    return df.transform(keep_plausible_age, limits).transform(keep_ultra_distance, limits).transform(keep_plausible_speed, limits)


def fill_unknown(df: DataFrame) -> DataFrame:
    """Replace NULL with 'unknown' in every string column; other types are untouched."""
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.fillna("unknown", subset=text_columns) if text_columns else df


# Reference statements, in DuckDB SQL over the raw table, of what the row filters
# without parsing return. The test suite compares their rows with Spark's.

MATCHING_UNITS_SQL = """
SELECT * FROM race_results
WHERE ((suffix(lower(event_distance_length), 'km') OR suffix(lower(event_distance_length), 'mi'))
        AND suffix(lower(athlete_performance), 'h'))
   OR (suffix(lower(event_distance_length), 'h') AND suffix(lower(athlete_performance), 'km'))
"""

PLAUSIBLE_AGE_SQL = """
SELECT * FROM race_results WHERE trunc(year_of_event - athlete_year_of_birth) BETWEEN 10 AND 95
"""

FILL_UNKNOWN_SQL = """
SELECT year_of_event, coalesce(event_dates, 'unknown') AS event_dates, coalesce(event_name, 'unknown') AS event_name,
       coalesce(event_distance_length, 'unknown') AS event_distance_length, event_number_of_finishers,
       coalesce(athlete_performance, 'unknown') AS athlete_performance, coalesce(athlete_club, 'unknown') AS athlete_club,
       coalesce(athlete_country, 'unknown') AS athlete_country, athlete_year_of_birth,
       coalesce(athlete_gender, 'unknown') AS athlete_gender, coalesce(athlete_age_category, 'unknown') AS athlete_age_category,
       coalesce(athlete_average_speed, 'unknown') AS athlete_average_speed, athlete_id,
       coalesce(source_file, 'unknown') AS source_file, loaded_at
FROM race_results
"""
