"""Data-quality audits of the raw results. They report rows and remove nothing.

Each audit is a filter followed by a distinct or a grouped count, so it combines
map-side and shuffles only the (small) set of offending value combinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..functions.keys import content_digest
from ..schemas import FEED_COLUMNS
from . import cleaning as C
from .cleaning import DATE_PARSERS, SIZE_PARSERS

# Athlete codes seen in the feed that look like misspelt or non-standard codes.
SUSPECT_CODES = ("IRE", "DAN", "SVE", "NFI", "GRB", "TKS", "ACT")

# Age bounds of the outlier audit: under 18 or over 80.
YOUNG_AGE, OLD_AGE = 18, 80


def _counted(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def audit_gender_category(raw: DataFrame) -> DataFrame:
    """Rows per (gender, category) where an M category does not start with 'M' or
    an F category does not start with 'W' (case-sensitive)."""
    g, initial = F.col("athlete_gender"), F.substring("athlete_age_category", 1, 1)
    odd = ((g == "M") & (initial != "M")) | ((g == "F") & (initial != "W"))
    return _counted(raw.filter(odd), "athlete_gender", "athlete_age_category")


def audit_year_mismatch(raw: DataFrame) -> DataFrame:
    """Rows per (year, date text) whose date text holds another year."""
    y = P.year_in_date_text("event_dates")
    return _counted(raw.filter(y != F.col("year_of_event")), "year_of_event", "event_dates")


def audit_year_match(raw: DataFrame) -> DataFrame:
    """Distinct (year, date text) whose date text holds the same year."""
    y = P.year_in_date_text("event_dates")
    return raw.filter(y == F.col("year_of_event")).select("year_of_event", "event_dates").distinct()


def audit_unit_mismatch(raw: DataFrame) -> DataFrame:
    """Distinct (size, performance) pairs whose units do not belong together,
    comparing final characters case-sensitively."""
    s, p = F.col("event_distance_length"), F.col("athlete_performance")
    s_dist = s.endswith("km") | s.endswith("mi")
    s_time = s.endswith("h")
    p_time = p.endswith("h")
    p_dist = p.endswith("km")
    odd = (s_dist & ~p_time) | (s_time & ~p_dist) | (p_dist & ~s_time) | (p_time & ~s_dist)
    return raw.filter(odd).select("event_distance_length", "athlete_performance").distinct()


def audit_stage_races(raw: DataFrame) -> DataFrame:
    """Distinct dates, name, size and performance of races whose size mentions
    stages ('etapp' in any case)."""
    stage = F.lower(F.col("event_distance_length")).contains("etapp")
    return raw.filter(stage).select("event_dates", "event_name", "event_distance_length", "athlete_performance").distinct()


def audit_age_outliers(raw: DataFrame) -> DataFrame:
    """Distinct (year, birth year) whose untruncated age is under 18 or over 80."""
    age = F.col("year_of_event") - F.col("athlete_year_of_birth")
    return (
        raw.select("year_of_event", "athlete_year_of_birth", age.cast("double").alias("athlete_age"))
        .filter((F.col("athlete_age") < YOUNG_AGE) | (F.col("athlete_age") > OLD_AGE))
        .distinct()
    )


def audit_unparsed_dates(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL date texts that give no start date, before any row is dropped."""
    dates = raw.select("event_dates").filter(F.col("event_dates").isNotNull()).distinct()
    return dates.filter(P.start_date("event_dates").isNull())


def audit_short_races(raw: DataFrame) -> DataFrame:
    """Parsed size and unit of each unit-matched row of a 'km' race of 42 km or less."""
    sized = C.keep_matching_units(raw).select(
        P.race_size_value("event_distance_length").alias("distance_length_value"),
        P.race_size_unit("event_distance_length").alias("distance_length_type"),
    )
    return sized.filter((F.col("distance_length_type") == "km") & (F.col("distance_length_value") <= C.ULTRA_MIN_KM))


def audit_suspect_codes(raw: DataFrame, codes: tuple[str, ...] | list[str] = SUSPECT_CODES) -> DataFrame:
    """The raw athlete country of every row whose code, upper-cased, is suspect."""
    wanted = sorted({c.upper() for c in codes})
    return raw.filter(F.upper("athlete_country").isin(*wanted)).select("athlete_country")


def rejection_counts(raw: DataFrame) -> DataFrame:
    """Rows entering and leaving each cleaning rule, applied in cleaning order.

    Each text is parsed once per row; the rules are then evaluated as flags and counted as running
    conjunctions in one aggregation, so the report is a single pass over the rows.
    """
    parsed = (
        raw.transform(lambda d: C.with_parsed_text(d, "event_distance_length", SIZE_PARSERS))
        .transform(lambda d: C.with_parsed_text(d, "event_dates", DATE_PARSERS))
        .transform(C.with_performance)
    )
    size_value, size_unit, perf_value = F.col("distance_length_value"), F.col("distance_length_type"), F.col("performance_value")
    flagged = parsed.select(
        F.coalesce(C.matching_units(), F.lit(False)).alias("units"),
        size_value.isNotNull().alias("size_parsed"),
        F.coalesce(C.ultra_distance(size_value, size_unit), F.lit(False)).alias("ultra_distance"),
        perf_value.isNotNull().alias("performance_parsed"),
        (F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).alias("dates_parsed"),
        F.coalesce(C.plausible_age(), F.lit(False)).alias("age"),
        P.is_consistent_gender("athlete_gender", "athlete_age_category").alias("gender_category"),
        F.coalesce(C.positive_measures(size_value, perf_value), F.lit(False)).alias("positive_measures"),
        F.coalesce(C.plausible_speed(P.average_speed(size_value, size_unit, perf_value)), F.lit(False)).alias("speed"),
    )
    steps = flagged.columns
    survivors = []
    running = F.lit(True)
    for step in steps:
        running = running & F.col(step)
        survivors.append(F.count_if(running).alias(step))
    counted = flagged.agg(F.count(F.lit(1)).alias("_all"), *survivors)
    rows = []
    previous = F.col("_all")
    for order, step in enumerate(steps, start=1):
        rows.append(
            F.struct(
                F.lit(order).alias("step_order"),
                F.lit(step).alias("step"),
                previous.alias("rows_in"),
                F.col(step).alias("rows_out"),
            )
        )
        previous = F.col(step)
    return counted.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


# Reference statements, in DuckDB SQL over the raw table, of what the audits return.
# The test suite runs them and compares their rows with the Spark results.

GENDER_CATEGORY_AUDIT_SQL = """
SELECT athlete_gender, athlete_age_category, count(*) AS rows
FROM race_results
WHERE (athlete_gender = 'M' AND substr(athlete_age_category, 1, 1) <> 'M')
   OR (athlete_gender = 'F' AND substr(athlete_age_category, 1, 1) <> 'W')
GROUP BY athlete_gender, athlete_age_category
"""

_TEXT_YEAR = """
    CASE WHEN length(event_dates) >= 10
          AND regexp_full_match(trim(substr(event_dates, 7, 4)), '[+-]?[0-9]+')
         THEN CAST(trim(substr(event_dates, 7, 4)) AS INTEGER) END
"""

YEAR_MISMATCH_AUDIT_SQL = f"""
SELECT year_of_event, event_dates, count(*) AS rows
FROM race_results
WHERE {_TEXT_YEAR} <> year_of_event
GROUP BY year_of_event, event_dates
"""

YEAR_MATCH_AUDIT_SQL = f"""
SELECT DISTINCT year_of_event, event_dates
FROM race_results
WHERE {_TEXT_YEAR} = year_of_event
"""

UNIT_MISMATCH_AUDIT_SQL = """
SELECT DISTINCT event_distance_length, athlete_performance
FROM race_results
WHERE ((suffix(event_distance_length, 'km') OR suffix(event_distance_length, 'mi'))
        AND NOT suffix(athlete_performance, 'h'))
   OR (suffix(event_distance_length, 'h') AND NOT suffix(athlete_performance, 'km'))
   OR (suffix(athlete_performance, 'km') AND NOT suffix(event_distance_length, 'h'))
   OR (suffix(athlete_performance, 'h')
        AND NOT (suffix(event_distance_length, 'km') OR suffix(event_distance_length, 'mi')))
"""

STAGE_RACES_AUDIT_SQL = """
SELECT DISTINCT event_dates, event_name, event_distance_length, athlete_performance
FROM race_results
WHERE lower(event_distance_length) LIKE '%etapp%'
"""

AGE_OUTLIERS_AUDIT_SQL = """
SELECT DISTINCT year_of_event, athlete_year_of_birth,
       CAST(year_of_event - athlete_year_of_birth AS DOUBLE) AS athlete_age
FROM race_results
WHERE year_of_event - athlete_year_of_birth < 18 OR year_of_event - athlete_year_of_birth > 80
"""

SUSPECT_CODES_AUDIT_SQL = """
SELECT athlete_country
FROM race_results
WHERE upper(athlete_country) IN ('IRE', 'DAN', 'SVE', 'NFI', 'GRB', 'TKS', 'ACT')
"""


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Per landed file: its rows, and how many of them repeat a feed row (all 13 feed
    fields equal, NULLs equal) that landed before, in an earlier file or earlier in
    the same file.

    Copies are told by a digest of the feed fields, so the fields themselves are never
    moved. They are counted per file first (a hash aggregate, combined map-side), so the
    ranking window over each feed row sees one row per file that holds it; a feed row has
    only a few copies, so no window partition is large.
    The first copy of a feed row is the one in the earliest file by (loaded_at,
    source_file); within a file the copies are interchangeable.
    """
    rows = raw.select(content_digest(FEED_COLUMNS).alias("_feed"), "source_file", "loaded_at")
    per_file = rows.groupBy("_feed", "source_file", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    order = Window.partitionBy("_feed").orderBy(F.col("loaded_at").asc_nulls_last(), F.col("source_file").asc_nulls_last())
    ranked = per_file.withColumn("_first", F.row_number().over(order) == 1)
    repeats = F.when(F.col("_first"), F.col("copies") - 1).otherwise(F.col("copies"))
    return ranked.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.sum("copies").alias("rows"),
        F.sum(repeats).alias("repeated_rows"),
    )


def landing_delay(raw: DataFrame) -> DataFrame:
    """Per race year (of the parsed end date): result rows with readable dates and
    the minimum, exact median and maximum days from the race's end to the landing of
    the file that carried the row.

    The exact median keeps a map of distinct delays per year, which is bounded by the
    number of distinct day counts, not by the number of rows.
    """
    ended = C.with_values_once(raw.select("loaded_at", "event_dates"), {"end_date": P.end_date("event_dates")})
    delays = ended.filter(F.col("end_date").isNotNull() & F.col("loaded_at").isNotNull()).select(
        F.year("end_date").alias("race_year"),
        F.datediff(F.to_date("loaded_at"), F.col("end_date")).alias("delay_days"),
    )
    return delays.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("results"),
        F.min("delay_days").alias("min_delay_days"),
        F.median("delay_days").cast("double").alias("median_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )
