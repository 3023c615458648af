"""The silver layer: one wide, typed, validated row per kept result and country match.

    raw results -> units match -> size parsed, > marathon -> performance parsed
      -> dates parsed -> plausible age -> consistent gender -> positive measures
      -> plausible speed -> race label split -> host and athlete countries
      -> NULL text as 'unknown' -> surrogate keys -> silver columns

Every step is narrow: the only joins are against the country lookup, which is
broadcast after a size check, so the plan has no shuffle of result rows and works the
same on a static table and on a stream of landed files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions import parsing as P
from ..operators import cleaning as C
from ..operators.countries import country_lookup, resolve_country
from ..operators.cleaning import DATE_PARSERS, LABEL_PARSERS, SIZE_PARSERS
from ..operators.joins import broadcast_if_bounded
from ..schemas import SILVER_COLUMNS

# Feed columns the cleaning reads; the rest are pruned at the scan.
_USED_FEED_COLUMNS = [
    "year_of_event",
    "event_dates",
    "event_name",
    "event_distance_length",
    "event_number_of_finishers",
    "athlete_performance",
    "athlete_club",
    "athlete_country",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_age_category",
    "athlete_id",
]


def kept_results(raw: DataFrame, carried: Sequence[str] = (), limits: C.Limits = C.PRESENT_LIMITS) -> DataFrame:
    """Raw rows that pass every validation rule, with their parsed measures, dates,
    gender label and speed. Repeated rows stay repeated. `carried` names further columns
    of the raw rows to keep.

    Cheap rules run first, and each text is parsed once per row, only in rows that
    passed the rules before.
    """
    return (
        raw.select(*_USED_FEED_COLUMNS, *carried)
        .transform(C.keep_matching_units)
        .transform(C.keep_plausible_age, limits)
        .filter(P.is_consistent_gender("athlete_gender", "athlete_age_category"))
        .transform(lambda d: C.with_parsed_text(d, "event_distance_length", SIZE_PARSERS))
        .transform(C.keep_ultra_distance, limits)
        .transform(lambda d: C.with_parsed_text(d, "event_dates", DATE_PARSERS))
        .filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .transform(C.with_performance)
        .filter(F.col("performance_value").isNotNull())
        .withColumn("gender_label", P.gender_label("athlete_gender"))
        .transform(C.keep_positive_measures)
        .transform(C.with_average_speed)
        .transform(C.keep_plausible_speed, limits)
    )


def with_countries(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Split the race label and resolve the host and athlete country names."""
    names = broadcast_if_bounded(lookup)
    return (
        df.transform(lambda d: C.with_parsed_text(d, "event_name", LABEL_PARSERS))
        .transform(lambda d: resolve_country(d, names, "event_country_code", "event_country", checked=True))
        .transform(lambda d: resolve_country(d, names, "athlete_country", "athlete_country_name", checked=True))
    )


def with_keys(df: DataFrame) -> DataFrame:
    """Add date_id, event_id, athlete_id (replacing the source id) and result_id."""
    keyed = df.withColumns(
        {
            "date_id": K.date_key("start_date", "end_date"),
            "event_id": K.event_key("name_of_event", "start_date"),
            "athlete_id": K.athlete_key("athlete_id", "athlete_year_of_birth", "athlete_gender", "athlete_country_name"),
        }
    )
    return keyed.withColumn("result_id", K.result_key("athlete_id", "event_id"))


def silver_results(
    raw: DataFrame,
    current: DataFrame,
    historical: DataFrame,
    lookup: DataFrame | None = None,
    carried: Sequence[str] = (),
    limits: C.Limits = C.PRESENT_LIMITS,
) -> DataFrame:
    """Clean, validate and enrich raw results into the silver columns.

    raw: feed rows (snake-case names); current, historical: the code lists. Pass a
    prepared lookup to reuse one snapshot across runs (as the stream does). `carried`
    names columns of the raw rows to add, such as the file they came in.
    """
    lookup = lookup if lookup is not None else country_lookup(current, historical)
    return (
        kept_results(raw, carried, limits)
        .transform(lambda d: with_countries(d, lookup))
        .transform(C.fill_unknown)
        .transform(with_keys)
        .withColumn("athlete_gender", F.col("gender_label"))
        .select(*SILVER_COLUMNS, *carried)
    )
