"""Profiling queries over any table: shape, NULLs, cardinalities, summaries, top-k.

Distinct counts take one aggregation per column over a scan of that column, joined
into one result; other profiles are a single aggregation. Nothing is collected to the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import parsing as P
from ..functions.keys import plain_number

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType)
QUANTILES = (0.25, 0.5, 0.75)
# Relative accuracy of approximate quartiles: 1 / 10,000 of the count.
QUANTILE_ACCURACY = 10_000


def _rows_of(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one aggregated row into one row per struct."""
    return agg_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each named table."""
    shapes = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        shapes = one if shapes is None else shapes.unionByName(one)
    return shapes


def numeric_summary(df: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min, approximate quartiles and max of every int,
    bigint and double column, over non-NULL values."""
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    aggs = []
    for c in columns:
        x = F.col(c)
        quartiles = F.percentile_approx(x.cast("double"), list(QUANTILES), QUANTILE_ACCURACY)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("count"),
                F.avg(x).cast("double").alias("mean"),
                F.stddev_samp(x).cast("double").alias("stddev"),
                F.min(x).cast("double").alias("min"),
                quartiles[0].alias("q25"),
                quartiles[1].alias("q50"),
                quartiles[2].alias("q75"),
                F.max(x).cast("double").alias("max"),
            ).alias(c)
        )
    summary = df.agg(*aggs)
    return _rows_of(summary, [F.col(c) for c in columns])


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column, only for columns that have any."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    rows = _rows_of(
        counts,
        [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns],
    )
    return rows.filter(F.col("null_count") > 0)


def _column_counts(df: DataFrame, column: str) -> DataFrame:
    """One row: the column's name, non-NULL rows, NULL rows and distinct values."""
    x = F.col(column)
    return df.select(column).agg(
        F.lit(column).alias("column_name"),
        F.count(x).alias("non_null_count"),
        F.count_if(x.isNull()).alias("null_count"),
        F.count_distinct(x).alias("distinct_count"),
    )


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: non-NULL rows, NULL rows and exact distinct non-NULL values.

    Each column is profiled by its own aggregation over a one-column scan, and the
    rows are unioned into one job. A columnar scan of one column reads only that
    column, so the bytes read equal one full scan, while a single aggregation with
    many distinct counts would make Spark copy every row once per column.
    """
    return _union_all([_column_counts(df, c) for c in df.columns])


# Raw feed attributes whose cardinality is tracked, with their output names.
DISTINCT_COUNT_COLUMNS = {
    "event_name": "event_names",
    "athlete_country": "athlete_countries",
    "athlete_id": "athletes",
    "event_dates": "date_texts",
    "year_of_event": "years",
    "athlete_club": "clubs",
}


def distinct_counts(df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """One row: exact distinct non-NULL values of each named column, each counted by
    its own one-column aggregation (see column_profile) and gathered into one row."""
    columns = columns or DISTINCT_COUNT_COLUMNS
    per_column = _union_all(
        [df.select(c).agg(F.lit(alias).alias("name"), F.count_distinct(c).alias("n")) for c, alias in columns.items()]
    )
    return per_column.agg(*[F.max(F.when(F.col("name") == alias, F.col("n"))).alias(alias) for alias in columns.values()])


def _age_stats(age: Column, scope: str) -> Column:
    return F.struct(
        F.lit(scope).alias("scope"),
        F.count(age).alias("count"),
        F.avg(age).cast("double").alias("mean"),
        F.stddev_samp(age).cast("double").alias("stddev"),
        F.min(age).alias("min"),
        F.max(age).alias("max"),
    )


def age_summary(raw: DataFrame) -> DataFrame:
    """Age statistics over all rows and over ages strictly between 10 and 90."""
    age = P.age_at_race("year_of_event", "athlete_year_of_birth")
    inner = F.when((age > 10) & (age < 90), age)
    stats = raw.agg(_age_stats(age, "all").alias("a"), _age_stats(inner, "between_10_and_90").alias("b"))
    return _rows_of(stats, [F.col("a"), F.col("b")])


def value_histogram(df: DataFrame, column: str | Column, name: str, count_name: str = "rows") -> DataFrame:
    """Rows per value of an expression, NULL its own group."""
    expr = F.col(column) if isinstance(column, str) else column
    return df.groupBy(expr.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def birth_year_histogram(raw: DataFrame) -> DataFrame:
    """Rows per athlete birth year, NULL its own group."""
    return value_histogram(raw, "athlete_year_of_birth", "athlete_year_of_birth")


def value_length_histogram(df: DataFrame, column: str = "athlete_year_of_birth") -> DataFrame:
    """Rows per text length of a column's values (a double as '1980.0' has 6)."""
    return value_histogram(df, F.length(plain_number(column)), "value_length")


def athletes_by_gender(df: DataFrame, gender: str = "athlete_gender", athlete: str = "athlete_id") -> DataFrame:
    """Distinct non-NULL athletes per gender value, NULL gender its own group."""
    return df.groupBy(gender).agg(F.count_distinct(athlete).alias("athletes"))


def top_values(df: DataFrame, column: str, k: int, count_name: str = "rows", rarest: bool = False) -> DataFrame:
    """The k most (or least) frequent values of a column, NULL a value like any other;
    ties by value ascending, NULL first. Spark keeps only k rows per partition."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    by_count = F.col(count_name).asc() if rarest else F.col(count_name).desc()
    return counts.orderBy(by_count, F.col(column).asc_nulls_first()).limit(k)


def top_ages(raw: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent ages strictly between 10 and 90; ties by age."""
    age = P.age_at_race("year_of_event", "athlete_year_of_birth")
    aged = raw.select(age.alias("athlete_age")).filter((F.col("athlete_age") > 10) & (F.col("athlete_age") < 90))
    return top_values(aged, "athlete_age", k, count_name="amount")


def athlete_club_pairs(raw: DataFrame, k: int = 5) -> DataFrame:
    """The first k distinct (athlete_id, athlete_club) pairs by id, then club."""
    return (
        raw.select("athlete_id", "athlete_club")
        .distinct()
        .orderBy(F.col("athlete_id").asc_nulls_first(), F.col("athlete_club").asc_nulls_first())
        .limit(k)
    )


PREVIEW_COLUMNS = ("year_of_event", "athlete_year_of_birth", "athlete_age_category")


def preview(df: DataFrame, columns: tuple[str, ...] | list[str] = PREVIEW_COLUMNS, n: int = 5) -> DataFrame:
    """Any n rows of the chosen columns, values unchanged."""
    return df.select(*columns).limit(n)


# Reference statements, in DuckDB SQL over the input tables, of what the profiles of
# the raw results return. The test suite runs them and compares rows with Spark's.

RAW_COLUMNS = [
    "year_of_event", "event_dates", "event_name", "event_distance_length", "event_number_of_finishers",
    "athlete_performance", "athlete_club", "athlete_country", "athlete_year_of_birth", "athlete_gender",
    "athlete_age_category", "athlete_average_speed", "athlete_id", "source_file", "loaded_at",
]

TABLE_SHAPE_SQL = """
SELECT 'race_results' AS table_name, count(*) AS row_count, 15 AS column_count FROM race_results
UNION ALL SELECT 'result_lines', count(*), 3 FROM result_lines
UNION ALL SELECT 'country_codes', count(*), 4 FROM country_codes
UNION ALL SELECT 'country_codes_old', count(*), 4 FROM country_codes_old
"""

NULL_COUNTS_SQL = (
    "SELECT column_name, null_count FROM ("
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count FROM race_results" for c in RAW_COLUMNS
    )
    + ") WHERE null_count > 0"
)

COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM race_results"
    for c in RAW_COLUMNS
)

DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT event_name) AS event_names, count(DISTINCT athlete_country) AS athlete_countries,
       count(DISTINCT athlete_id) AS athletes, count(DISTINCT event_dates) AS date_texts,
       count(DISTINCT year_of_event) AS years, count(DISTINCT athlete_club) AS clubs
FROM race_results
"""

_AGE = "CAST(trunc(year_of_event - athlete_year_of_birth) AS INTEGER)"

AGE_SUMMARY_SQL = f"""
SELECT 'all' AS scope, count(age) AS count, avg(age) AS mean, stddev_samp(age) AS stddev,
       min(age) AS min, max(age) AS max
FROM (SELECT {_AGE} AS age FROM race_results)
UNION ALL
SELECT 'between_10_and_90', count(age), avg(age), stddev_samp(age), min(age), max(age)
FROM (SELECT {_AGE} AS age FROM race_results) WHERE age > 10 AND age < 90
"""

BIRTH_YEAR_HISTOGRAM_SQL = """
SELECT athlete_year_of_birth, count(*) AS rows FROM race_results GROUP BY athlete_year_of_birth
"""

VALUE_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(CAST(athlete_year_of_birth AS VARCHAR)) AS INTEGER) AS value_length, count(*) AS rows
FROM race_results GROUP BY 1
"""

ATHLETES_BY_GENDER_SQL = """
SELECT athlete_gender, count(DISTINCT athlete_id) AS athletes FROM race_results GROUP BY athlete_gender
"""


def top_values_sql(column: str, k: int, count_name: str = "rows", rarest: bool = False) -> str:
    """DuckDB statement of top_values over the raw results."""
    direction = "ASC" if rarest else "DESC"
    return (
        f"SELECT {column}, count(*) AS {count_name} FROM race_results GROUP BY {column} "
        f"ORDER BY {count_name} {direction}, {column} ASC NULLS FIRST LIMIT {k}"
    )


TOP_ATHLETE_COUNTRIES_SQL = top_values_sql("athlete_country", 10, "times_represented")
TOP_RACE_SIZES_SQL = top_values_sql("event_distance_length", 10)
TOP_CLUBS_SQL = top_values_sql("athlete_club", 5)
RAREST_PERFORMANCES_SQL = top_values_sql("athlete_performance", 5, rarest=True)
RAREST_CLUBS_SQL = top_values_sql("athlete_club", 5, rarest=True)

TOP_AGES_SQL = f"""
SELECT athlete_age, count(*) AS amount
FROM (SELECT {_AGE} AS athlete_age FROM race_results)
WHERE athlete_age > 10 AND athlete_age < 90
GROUP BY athlete_age ORDER BY amount DESC, athlete_age ASC LIMIT 5
"""

ATHLETE_CLUB_PAIRS_SQL = """
SELECT DISTINCT athlete_id, athlete_club FROM race_results
ORDER BY athlete_id ASC NULLS FIRST, athlete_club ASC NULLS FIRST LIMIT 5
"""
