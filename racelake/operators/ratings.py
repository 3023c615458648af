"""How strong athletes are across all races, and what they are likely to do next.

`finishers` are the best performances of each edition, as operators.editions gives them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import step_tables, temporary_table
from .editions import EDITION, MEDIAN_ACCURACY, SIZE
from .joins import broadcast_if_bounded

# Largest error of a rating, as a part of it.
RATING_ERROR = 1e-4
# Performances, about, that one task holds while athletes are rated.
ROWS_PER_PART = 500_000
FIRST_PREDICTED_DAY = dt.date(2026, 1, 1)


def log_speed() -> Column:
    size, measured = F.log("distance_length_value"), F.log("performance_value")
    return F.when(F.col("distance_length_type") == "km", size - measured).otherwise(measured - size)


def athlete_ratings(finishers: DataFrame, error: float = RATING_ERROR) -> DataFrame:
    """One number for each athlete, above 1 for the faster ones, that allows for how fast
    the editions were in which they ran.

    The logarithm of a speed is taken as the mean of all, plus a number of the athlete, plus
    a number of the edition. The numbers minimise the squared errors plus their own squares.
    Given the editions' numbers, those of athletes follow at once. That leaves one linear
    equation for each edition, which conjugate gradients solve: a step sends the editions'
    values to their athletes and back. In each equation the edition's own coefficient
    exceeds the sum of the others by at least 1, so no number is further from the solution
    than the largest residual.

    The performances are dealt by athlete once and kept so by the executors. A step then
    moves only sums of editions, not the performances.
    """
    spark = finishers.sparkSession
    editions = temporary_table(spark, finishers.select(*EDITION).distinct().withColumn("edition", F.monotonically_increasing_id()), "editions")
    speeds = finishers.join(broadcast_if_bounded(editions), EDITION).select("edition", "athlete_id", log_speed().alias("speed"))
    parts = finishers.count() // ROWS_PER_PART + 1
    dealt = speeds.repartition(parts, "athlete_id").sortWithinPartitions("athlete_id").persist()
    rows = dealt.withColumn("speed", F.col("speed") - F.lit(dealt.agg(F.avg("speed")).first()[0]))
    store = step_tables(spark, "ratings")
    athlete = Window.partitionBy("athlete_id")

    def strength(value: str) -> Column:
        """The best number of each athlete for what is left of their rows."""
        return F.sum(value).over(athlete) / (F.count(F.lit(1)).over(athlete) + 1)

    left = F.sum(F.col("speed") - F.col("strength")).alias("left")
    weight = (F.count(F.lit(1)) + 1).alias("weight")
    state = store(rows.withColumn("strength", strength("speed")).groupBy("edition").agg(left, weight))
    state = state.select("edition", "weight", F.lit(0.0).alias("pace"), "left", (F.col("left") / F.col("weight")).alias("step"))
    size = F.sum(F.col("left") ** 2 / F.col("weight"))
    largest, before = state.agg(F.max(F.abs("left")), size).first()
    while (largest or 0.0) > error:
        stepped = rows.join(broadcast_if_bounded(state.select("edition", "step")), "edition")
        returned = stepped.withColumn("strength", strength("step")).groupBy("edition").agg(F.sum("strength").alias("returned"))
        moved = store(state.join(returned, "edition").withColumn("change", F.col("weight") * F.col("step") - F.col("returned")))
        length = F.lit(before / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0])
        state = moved.select(
            "edition", "weight", "step",
            (F.col("pace") + length * F.col("step")).alias("pace"), (F.col("left") - length * F.col("change")).alias("left"),
        )
        largest, after = state.agg(F.max(F.abs("left")), size).first()
        state = state.withColumn("step", F.col("left") / F.col("weight") + F.lit(after / before) * F.col("step"))
        before = after
    own = rows.join(broadcast_if_bounded(state.select("edition", "pace")), "edition")
    ratings = own.groupBy("athlete_id").agg(
        F.exp(F.sum(F.col("speed") - F.col("pace")) / (F.count(F.lit(1)) + 1)).alias("rating"),
        F.count_distinct("edition").alias("editions"),
    )
    ratings = temporary_table(spark, ratings, "athlete-ratings")
    dealt.unpersist()
    return ratings


def predicted_performances(finishers: DataFrame, first_day: dt.date = FIRST_PREDICTED_DAY) -> DataFrame:
    """A prediction for every performance from first_day on, learned from those before it.

    It starts from the median of the same size and gender. A size or gender without earlier
    results takes the trend of all sizes of its type: performance grows as a power of size.
    Athletes with earlier results are then taken to be as much faster or slower than usual
    as they were on average, drawn towards 0 as by one more result at the median. A size
    type without earlier results gets no prediction.
    """
    earlier, later = finishers.filter(F.col("start_date") < F.lit(first_day)), finishers.filter(F.col("start_date") >= F.lit(first_day))
    kind = [*SIZE, "athlete_gender"]
    measured, size = F.log("performance_value"), F.log("distance_length_value")
    usual = earlier.groupBy(*kind).agg(F.log(F.percentile_approx("performance_value", 0.5, MEDIAN_ACCURACY)).alias("usual"))
    usual = broadcast_if_bounded(temporary_table(finishers.sparkSession, usual, "usual_performances"))
    # With a single size, speed is taken to stay the same.
    power = F.coalesce(F.regr_slope(measured, size), F.lit(1.0))
    trend = earlier.groupBy("distance_length_type").agg(power.alias("power"), F.avg(measured).alias("_measured"), F.avg(size).alias("_size"))
    slower = F.when(F.col("distance_length_type") == "km", 1).otherwise(-1)
    athletes = (
        earlier.join(usual, kind)
        .groupBy("athlete_id")
        .agg((F.sum(slower * (measured - F.col("usual"))) / (F.count(F.lit(1)) + 1)).alias("slowness"))
    )
    expected = F.coalesce("usual", F.col("_measured") + F.col("power") * (size - F.col("_size")))
    log_prediction = expected + slower * F.coalesce("slowness", F.lit(0.0))
    known = later.join(usual, kind, "left").join(F.broadcast(trend), "distance_length_type", "left").join(athletes, "athlete_id", "left")
    # Within what a double can hold, also for absurd sizes.
    bounded = F.when(log_prediction.isNotNull(), F.greatest(F.lit(-700.0), F.least(F.lit(700.0), log_prediction)))
    return known.select(*EDITION, "athlete_id", "athlete_gender", "performance_value", F.exp(bounded).alias("predicted_performance"))
