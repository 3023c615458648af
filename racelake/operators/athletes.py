"""Athletes over time: their clubs and countries, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parsing as P


def athlete_affiliations(raw: DataFrame) -> DataFrame:
    """Each athlete's clubs and countries as dated periods that neither overlap nor leave
    gaps. The last landed row of a race day decides both; a return to a former club opens a
    new period. Rows without athlete_id or readable start date are left out."""
    dated = raw.filter(F.col("athlete_id").isNotNull()).select(
        "athlete_id", P.start_date("event_dates").alias("start_date"), F.struct("loaded_at", "athlete_club", "athlete_country").alias("_row")
    )
    days = dated.filter(F.col("start_date").isNotNull()).groupBy("athlete_id", "start_date").agg(F.max("_row").alias("_row"))
    by_date = Window.partitionBy("athlete_id").orderBy("start_date")
    now = F.struct("_row.athlete_club", "_row.athlete_country")
    numbered = days.select(
        "athlete_id", "start_date", "_row.athlete_club", "_row.athlete_country",
        F.row_number().over(by_date).alias("_day"),
        F.count(F.lit(1)).over(Window.partitionBy("athlete_id")).alias("_days"),
        now.eqNullSafe(F.lag(now).over(by_date)).alias("_same"),
    )
    periods = numbered.filter(~F.col("_same"))
    return periods.select(
        "athlete_id",
        F.col("start_date").alias("valid_from"),
        F.date_sub(F.lead("start_date").over(by_date), 1).alias("valid_to"),
        "athlete_club",
        "athlete_country",
        (F.coalesce(F.lead("_day").over(by_date), F.col("_days") + 1) - F.col("_day")).cast("long").alias("race_days"),
    )


def athlete_retention(kept: DataFrame) -> DataFrame:
    """Of the athletes who started in one year, how many raced in each later year."""
    years = kept.filter(F.col("athlete_id").isNotNull()).select("athlete_id", "year_of_event").distinct()
    first = F.min("year_of_event").over(Window.partitionBy("athlete_id"))
    counts = years.withColumn("first_year", first).groupBy("first_year", "year_of_event").agg(F.count(F.lit(1)).alias("athletes"))
    # Every athlete of a cohort races in its first year.
    cohort = F.max(F.when(F.col("year_of_event") == F.col("first_year"), F.col("athletes"))).over(Window.partitionBy("first_year"))
    return counts.withColumn("cohort_athletes", cohort).select(
        "first_year", "year_of_event", "athletes", "cohort_athletes", (F.col("athletes") / F.col("cohort_athletes")).alias("retention")
    )
