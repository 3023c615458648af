"""Input tables of a results service, stored as Parquet under one folder.

Each table lives at `<folder>/<name>.parquet`. Reads are lazy: Spark prunes columns
and pushes filters into the scan of each query that uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RACE_RESULTS = "race_results"
RESULT_LINES = "result_lines"
COUNTRY_CODES = "country_codes"
COUNTRY_CODES_OLD = "country_codes_old"
INPUT_TABLES = (RACE_RESULTS, RESULT_LINES, COUNTRY_CODES, COUNTRY_CODES_OLD)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Snapshot of one stored table."""
    return spark.read.parquet(table_path(folder, name))


def race_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RACE_RESULTS)


def result_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RESULT_LINES)


def current_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTRY_CODES)


def historical_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTRY_CODES_OLD)
