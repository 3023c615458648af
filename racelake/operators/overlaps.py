"""What the same athletes have in common: races they also run, and clubs whose names are
nearly equal. Both work on raw rows, in which a repeated row counts once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import temporary_table
from .joins import broadcast_if_bounded, pairs_sharing

RELATED_RACES = 10
SPELLING_EDITS = 2


def related_races(raw: DataFrame, most: int = RELATED_RACES) -> DataFrame:
    """For each race, the races whose athletes overlap most with its own: shared athletes
    as a part of all athletes of the two. A race is an event_name with all its years and
    sizes. Races without a common athlete are never related."""
    spark = raw.sparkSession
    entries = raw.filter(F.col("event_name").isNotNull() & F.col("athlete_id").isNotNull()).select("event_name", "athlete_id").distinct()
    named = entries.groupBy("event_name").agg(F.count(F.lit(1)).alias("athletes")).orderBy("event_name")
    # Numbers in the order of the names, so that ties need no names.
    races = temporary_table(spark, named.withColumn("race", F.monotonically_increasing_id()), "races")
    starts = temporary_table(spark, entries.join(broadcast_if_bounded(races), "event_name").select("race", "athlete_id"), "starts")

    def about(race: str, **columns: str) -> DataFrame:
        return broadcast_if_bounded(races.select(F.col("race").alias(race), *[F.col(c).alias(name) for name, c in columns.items()]))

    shared = pairs_sharing(starts, "athlete_id", "race").groupBy("race", "other").agg(F.count(F.lit(1)).alias("shared_athletes"))
    sized = shared.join(about("race", _own="athletes"), "race").join(about("other", _others="athletes"), "other")
    similarity = F.col("shared_athletes") / (F.col("_own") + F.col("_others") - F.col("shared_athletes"))
    directions = F.array(F.struct("race", "other"), F.struct(F.col("other").alias("race"), F.col("race").alias("other")))
    both = sized.select(F.inline(directions), "shared_athletes", similarity.alias("similarity"))
    nearest = Window.partitionBy("race").orderBy(F.desc("similarity"), "other")
    best = both.withColumn("preference", F.row_number().over(nearest)).filter(F.col("preference") <= most)
    # A task counts many pairs for each start that it reads.
    best = temporary_table(spark, best, "related-races", small_tasks=True)
    return (
        best.join(about("race", event_name="event_name"), "race")
        .join(about("other", related_race="event_name"), "other")
        .select("event_name", "related_race", "preference", "shared_athletes", "similarity")
    )


def compared_name(text: str | Column) -> Column:
    """A name without differences of case and of spaces."""
    return F.lower(F.regexp_replace(F.trim(text), " +", " "))


def club_spellings(raw: DataFrame, edits: int = SPELLING_EDITS) -> DataFrame:
    """Pairs of club names that may be one club: at most `edits` characters apart, with an
    athlete who has rows under both. club is the name with more athletes."""
    entries = raw.filter(F.col("athlete_id").isNotNull() & F.col("athlete_club").isNotNull()).select("athlete_id", "athlete_club").distinct()
    members = temporary_table(raw.sparkSession, entries.withColumn("name", F.struct("athlete_club", compared_name("athlete_club").alias("form"))), "clubs")
    pairs = pairs_sharing(members, "athlete_id", "name")
    apart = F.levenshtein("name.form", "other.form", edits)  # -1 beyond the threshold
    near = pairs.select(F.col("name.athlete_club").alias("_one"), F.col("other.athlete_club").alias("_two"), apart.alias("edits")).filter("edits >= 0")
    shared = near.groupBy("_one", "_two", "edits").agg(F.count(F.lit(1)).alias("shared_athletes"))
    shared = temporary_table(raw.sparkSession, shared, "club-pairs", small_tasks=True)

    def athletes(name: str) -> DataFrame:
        return members.groupBy(F.col("athlete_club").alias(name)).agg(F.count(F.lit(1)).alias(f"{name}_athletes"))

    sized = shared.join(athletes("_one"), "_one").join(athletes("_two"), "_two")
    # _one is the smaller text, so it also comes first on a tie.
    ordered = F.col("_one_athletes") >= F.col("_two_athletes")

    def chosen(first: str, second: str, name: str) -> Column:
        return F.when(ordered, F.col(first)).otherwise(F.col(second)).alias(name)

    return sized.select(
        chosen("_one", "_two", "club"), chosen("_two", "_one", "variant"), "edits", "shared_athletes",
        chosen("_one_athletes", "_two_athletes", "club_athletes"), chosen("_two_athletes", "_one_athletes", "variant_athletes"),
    )
