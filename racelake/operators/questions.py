"""Questions asked of an event mart (mart_distance, or mart_length with its size column).

Marts hold one row per race edition, so these run on a table that is small next to the
results; still, each is a single distributed aggregation, never a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MART_SIZE_COLUMNS = ("event_distance_km", "event_length_h")


def _size_column(mart: DataFrame, size_col: str | None) -> str:
    if size_col:
        return size_col
    for name in MART_SIZE_COLUMNS:
        if name in mart.columns:
            return name
    raise ValueError(f"no size column among {mart.columns}")


def distance_distribution(mart: DataFrame, size_col: str | None = None) -> DataFrame:
    """Minimum, maximum, mean and exact median of the mart's race size, one value per
    mart row. The exact median keeps a map of distinct sizes, which stays small."""
    size = F.col(_size_column(mart, size_col))
    return mart.agg(
        F.min(size).cast("double").alias("min_km"),
        F.max(size).cast("double").alias("max_km"),
        F.avg(size).cast("double").alias("mean_km"),
        F.median(size).cast("double").alias("median_km"),
    )


def top_host_countries(mart: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with the most mart rows; ties by country name."""
    return (
        mart.groupBy("event_country")
        .agg(F.count(F.lit(1)).alias("amount_of_events"))
        .orderBy(F.col("amount_of_events").desc(), F.col("event_country").asc_nulls_first())
        .limit(k)
    )


def races_per_year(mart: DataFrame, since_year: int | None = None) -> DataFrame:
    """Mean over start years present of the distinct event names that year, to 2
    places; only start years from since_year on when given (NULL if none qualify)."""
    year = F.year("start_date")
    dated = mart.filter(year.isNotNull())
    rows = dated if since_year is None else dated.filter(year >= since_year)
    per_year = rows.groupBy(year.alias("start_year")).agg(F.count_distinct("event_name").alias("races"))
    mean = F.try_divide(F.sum(F.col("races").cast("decimal(38,0)")), F.count(F.lit(1)).cast("decimal(20,0)"))
    return per_year.agg(F.round(mean, 2).cast("double").alias("avg_races_per_year"))


def mart_head(mart: DataFrame, k: int = 5) -> DataFrame:
    """The first k mart rows by start date, ties by the other columns in mart order."""
    others = [c for c in mart.columns if c != "start_date"]
    order = [F.col("start_date").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in others]
    return mart.orderBy(*order).limit(k)
