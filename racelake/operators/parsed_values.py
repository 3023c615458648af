"""Review tables of the parsing rules: each distinct raw text beside what it parses to.

They let a data team see at a glance how every size label, performance, race label
and date text of the feed is read, and which ones the cleaning will drop. Texts are
made distinct before parsing, so the regex work is done once per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions import parsing as P
from ..functions.naming import normalize_column
from .countries import UNKNOWN


def _distinct_texts(raw: DataFrame, column: str) -> DataFrame:
    return raw.select(column).filter(F.col(column).isNotNull()).distinct()


def parsed_race_sizes(raw: DataFrame) -> DataFrame:
    """Size labels starting with a digit, with their value (km or h) and unit."""
    sizes = _distinct_texts(raw, "event_distance_length").select(
        "event_distance_length",
        P.race_size_value("event_distance_length").alias("distance_length_value"),
        P.race_size_unit("event_distance_length").alias("distance_length_type"),
    )
    return sizes.filter(F.col("distance_length_value").isNotNull())


def parsed_performances(raw: DataFrame) -> DataFrame:
    """Performance texts with a readable value, with value and unit."""
    perfs = _distinct_texts(raw, "athlete_performance").select(
        "athlete_performance",
        P.performance_value("athlete_performance").alias("performance_value"),
        P.performance_unit("athlete_performance").alias("performance_type"),
    )
    return perfs.filter(F.col("performance_value").isNotNull())


def split_event_labels(raw: DataFrame) -> DataFrame:
    """Race labels with the race name and host code split out."""
    return _distinct_texts(raw, "event_name").select(
        "event_name",
        P.event_name_part("event_name").alias("name_of_event"),
        P.event_code_part("event_name").alias("event_country_code"),
    )


def parsed_date_ranges(raw: DataFrame) -> DataFrame:
    """Date texts with their start and end dates (NULL where unreadable)."""
    return _distinct_texts(raw, "event_dates").select(
        "event_dates", P.start_date("event_dates").alias("start_date"), P.end_date("event_dates").alias("end_date")
    )


def athlete_ages(raw: DataFrame) -> DataFrame:
    """Distinct (year, birth year) pairs with the truncated age; nothing filtered."""
    pairs = (
        raw.select("year_of_event", "athlete_year_of_birth")
        .filter(F.col("year_of_event").isNotNull() & F.col("athlete_year_of_birth").isNotNull())
        .distinct()
    )
    return pairs.withColumn("athlete_age", P.age_at_race("year_of_event", "athlete_year_of_birth"))


def gender_consistency(raw: DataFrame) -> DataFrame:
    """Distinct (gender, category) pairs: whether they agree, and the gender label."""
    pairs = raw.select("athlete_gender", "athlete_age_category").distinct()
    ok = P.is_consistent_gender("athlete_gender", "athlete_age_category")
    return pairs.select(
        "athlete_gender",
        "athlete_age_category",
        ok.alias("is_consistent"),
        F.when(ok, P.gender_label("athlete_gender")).alias("gender_label"),
    )


def average_speeds(raw: DataFrame) -> DataFrame:
    """Distinct (size, performance) pairs that both parse to positive values, with
    the average speed they give (NULL for units other than km and h)."""
    pairs = (
        raw.select("event_distance_length", "athlete_performance")
        .filter(F.col("event_distance_length").isNotNull() & F.col("athlete_performance").isNotNull())
        .distinct()
    )
    parsed = pairs.select(
        "event_distance_length",
        "athlete_performance",
        P.race_size_value("event_distance_length").alias("distance_length_value"),
        P.race_size_unit("event_distance_length").alias("distance_length_type"),
        P.performance_value("athlete_performance").alias("performance_value"),
    ).filter((F.col("distance_length_value") > 0) & (F.col("performance_value") > 0))
    return parsed.withColumn(
        "athlete_avg_speed", P.average_speed("distance_length_value", "distance_length_type", "performance_value")
    )


def date_keys(raw: DataFrame) -> DataFrame:
    """Date texts that parse to both dates, with the date-range key."""
    dated = parsed_date_ranges(raw).filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    return dated.withColumn("date_id", K.date_key("start_date", "end_date"))


def event_keys(raw: DataFrame) -> DataFrame:
    """Distinct (race label, date text) pairs with both dates, with the event key."""
    pairs = raw.select("event_name", "event_dates").distinct()
    dated = pairs.select(
        "event_name",
        "event_dates",
        F.coalesce(P.event_name_part("event_name"), F.lit(UNKNOWN)).alias("name_of_event"),
        P.start_date("event_dates").alias("start_date"),
        P.end_date("event_dates").alias("end_date"),
    ).filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    return dated.select(
        "event_name", "event_dates", "name_of_event", "start_date", K.event_key("name_of_event", "start_date").alias("event_id")
    )


def normalized_headers(names: DataFrame, column: str = "original_name") -> DataFrame:
    """Distinct header names with their snake-case form."""
    distinct_names = names.select(F.col(column).alias("original_name")).filter(F.col("original_name").isNotNull()).distinct()
    return distinct_names.withColumn("normalized_name", normalize_column("original_name"))
