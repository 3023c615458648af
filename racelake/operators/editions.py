"""Race editions: placings, records, ages, late results and how complete each one is.

An edition is a race on one start date in one size: a distinct combination of the raw
event_name, start_date, distance_length_value and distance_length_type. One edition, or
one size, can hold a large share of all results. Every ranking and running best below
therefore works on distinct values or dates, counted first, and never sorts the results of
one edition or size in one task.

`kept` are cleaned results as plans.silver.kept_results gives them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions import parsing as P
from ..schemas import FEED_COLUMNS
from .countries import UNKNOWN

SIZE = ["distance_length_value", "distance_length_type"]
EDITION = ["event_name", "start_date", *SIZE]
AGE_GROUP_YEARS = 5
# What performance_by_age reads.
AGE_COLUMNS = [*SIZE, "performance_value", "performance_type", "gender_label", "year_of_event", "athlete_year_of_birth"]
# Error of an approximate median's position, as a share of the group, is one in this many.
MEDIAN_ACCURACY = 10_000


def matching_measures(kept: DataFrame) -> DataFrame:
    """Results whose performance measures what the race leaves open: hours for a distance
    in km, km for a time in hours."""
    size, measured = F.col("distance_length_type"), F.col("performance_type")
    return kept.filter(((size == "km") & (measured == "h")) | ((size == "h") & (measured == "km")))


def cost(performance: str | Column = "performance_value") -> Column:
    """A performance as a number of which less is better in either kind of race."""
    value = F.col(performance) if isinstance(performance, str) else performance
    return F.when(F.col("distance_length_type") == "km", value).otherwise(-value)


def finishers(kept: DataFrame) -> DataFrame:
    """The best performance of every athlete and gender in each edition. Results without
    event_name or athlete_id are left out; repeated rows count once."""
    named = matching_measures(kept).filter(F.col("event_name").isNotNull() & F.col("athlete_id").isNotNull())
    best = named.groupBy(*EDITION, "athlete_id", F.col("gender_label").alias("athlete_gender")).agg(F.min(cost()).alias("_cost"))
    return best.select(*EDITION, "athlete_id", "athlete_gender", F.abs("_cost").alias("performance_value"))


def edition_placings(finishers: DataFrame) -> DataFrame:
    """Every finisher's place in the edition and within their gender. Equal performances
    share a place and the places after them are skipped."""
    def count(gender: str) -> Column:
        return F.count_if(F.col("athlete_gender") == gender)

    values = finishers.groupBy(*EDITION, "performance_value").agg(count("Male").alias("_men"), count("Female").alias("_women"))
    edition = Window.partitionBy(*EDITION)
    better = edition.orderBy(cost()).rowsBetween(Window.unboundedPreceding, -1)
    counted = values.withColumns({
        "_men_before": F.coalesce(F.sum("_men").over(better), F.lit(0)),
        "_women_before": F.coalesce(F.sum("_women").over(better), F.lit(0)),
        "finishers": F.sum(F.col("_men") + F.col("_women")).over(edition),
    })
    own = F.when(F.col("athlete_gender") == "Male", F.col("_men_before")).otherwise(F.col("_women_before"))
    return finishers.join(counted, [*EDITION, "performance_value"]).select(
        *EDITION, "athlete_id", "athlete_gender", "performance_value",
        (F.col("_men_before") + F.col("_women_before") + 1).cast("int").alias("overall_place"),
        (own + 1).cast("int").alias("gender_place"),
        "finishers",
    )


def record_progression(finishers: DataFrame) -> DataFrame:
    """The performances that were records of their size and gender when they were run, with
    the best one of all earlier dates. Ties for a record on one date all count; equalling
    an older record doesn't."""
    kind = [*SIZE, "athlete_gender"]
    days = finishers.groupBy(*kind, "start_date").agg(F.min(cost()).alias("_best"))
    earlier = Window.partitionBy(*kind).orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    records = days.withColumn("_earlier", F.min("_best").over(earlier)).filter(F.col("_earlier").isNull() | (F.col("_best") < F.col("_earlier")))
    marks = records.select(*kind, "start_date", F.abs("_best").alias("performance_value"), F.abs("_earlier").alias("previous_best"))
    return finishers.join(marks, [*kind, "start_date", "performance_value"]).select(
        *kind, "start_date", "event_name", "athlete_id", "performance_value", "previous_best"
    )


def distinct_results(kept: DataFrame) -> DataFrame:
    """Kept results without resent copies: one row for equal feed columns, with the first
    loaded_at. kept must carry all feed columns and loaded_at."""
    others = [c for c in kept.columns if c not in (*FEED_COLUMNS, "loaded_at", "source_file")]
    # What was parsed follows from the feed columns, so any of the copies has it.
    return kept.groupBy(*FEED_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"), *[F.first(c).alias(c) for c in others])


def distinct_measures(kept: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like distinct_results, with only the given columns, which must follow from the feed
    columns. Neither sorts nor moves the feed columns."""
    # The given columns are the same in all copies, so grouping by them too splits none.
    return kept.groupBy(K.content_digest(FEED_COLUMNS).alias("_feed"), *columns).agg(F.count(F.lit(1)).alias("_copies")).select(*columns)


def performance_by_age(results: DataFrame) -> DataFrame:
    """Results, best and approximate median performance per size, gender and age group of
    five years, over results without copies."""
    age = (F.col("year_of_event") - F.col("athlete_year_of_birth")).cast("int")
    group = (F.floor(age / AGE_GROUP_YEARS) * AGE_GROUP_YEARS).cast("int")
    return (
        matching_measures(results)
        .groupBy(*SIZE, F.col("gender_label").alias("athlete_gender"), group.alias("age_group"))
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.abs(F.min(cost())).alias("best_performance"),
            F.percentile_approx("performance_value", 0.5, MEDIAN_ACCURACY).alias("median_performance"),
        )
    )


def edition_revisions(results: DataFrame) -> DataFrame:
    """For every landing that brought an edition results: how many were new, and the
    results and mean performance with it and before it. results have no copies."""
    named = matching_measures(results).filter(F.col("event_name").isNotNull())
    landings = named.groupBy(*EDITION, "loaded_at").agg(
        F.count(F.lit(1)).alias("new_results"), F.sum("performance_value").alias("_sum")
    )
    edition = Window.partitionBy(*EDITION).orderBy("loaded_at")
    so_far = edition.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = landings.withColumns({"total_results": F.sum("new_results").over(so_far), "_total": F.sum("_sum").over(so_far)})
    means = totals.withColumn("average_performance", F.col("_total") / F.col("total_results"))
    return means.select(
        *EDITION, "loaded_at", "new_results", "total_results", "average_performance",
        F.lag("average_performance").over(edition).alias("previous_average"),
    )


def merged_events(kept: DataFrame) -> DataFrame:
    """Races that share their event key with another race, whose results the marts
    therefore average together. A race is an event key, event_name and size."""
    named = kept.withColumn("name_of_event", F.coalesce(P.event_name_part("event_name"), F.lit(UNKNOWN)))
    keyed = named.withColumn("event_id", K.event_key("name_of_event", "start_date"))
    races = keyed.groupBy("event_id", "event_name", *SIZE, "name_of_event", "start_date").agg(F.count(F.lit(1)).alias("result_rows"))
    shared = races.withColumn("_races", F.count(F.lit(1)).over(Window.partitionBy("event_id"))).filter("_races > 1")
    return shared.select("event_id", "event_name", *SIZE, "name_of_event", "start_date", "result_rows")


def edition_completeness(raw: DataFrame) -> DataFrame:
    """Finishers that each edition reports beside the athletes whose results have landed,
    over all raw rows and by the raw texts."""
    landed = raw.groupBy("event_name", "event_dates", "event_distance_length").agg(
        F.max("event_number_of_finishers").alias("reported_finishers"),
        F.count_distinct("athlete_id").alias("landed_athletes"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return landed.select(
        "event_name", "event_dates", "event_distance_length", "reported_finishers", "landed_athletes",
        (F.col("reported_finishers") - F.col("landed_athletes")).alias("missing_finishers"), "last_loaded_at",
    )
