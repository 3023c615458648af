"""Readers of landed CSV files and of the landing folder itself.

Production reads declare their schema: inference costs an extra pass over the files
and may change a column's type when a new file arrives. Inference is kept for
exploring an unknown export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The code lists are exported in Latin-1; Spark names this charset ISO-8859-1.
LATIN_1 = "ISO-8859-1"


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """CSV with a header and column types inferred from the data (one extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep, encoding=encoding)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """CSV with a header read against a declared schema, mapped by position; a cell
    that does not parse as its column's type becomes NULL and the row is kept."""
    return spark.read.csv(path, header=True, schema=schema, sep=sep, encoding=encoding, mode="PERMISSIVE")


def read_code_list(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """A country-code list: Latin-1 text, all columns strings, 'NA' kept as text.
    The historical list is semicolon-separated because names contain commas."""
    return spark.read.csv(
        path, header=True, schema=schema, sep=sep, encoding=LATIN_1, mode="PERMISSIVE", nullValue=None
    )


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under a landing folder with its size and modification time. File
    contents are not read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return listing.select(F.col("path"), F.col("length"), F.col("modificationTime").alias("modified_at"))


def landing_inventory(race_results: DataFrame, result_lines: DataFrame) -> DataFrame:
    """One row per landed file of each table: its row count and landing time (the
    file's earliest loaded_at; raw text lines carry none)."""
    results = race_results.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("loaded_at").alias("loaded_at")
    )
    lines = result_lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.lit(None).cast("timestamp").alias("loaded_at")
    )
    return results.select(F.lit("race_results").alias("table_name"), "*").unionByName(
        lines.select(F.lit("result_lines").alias("table_name"), "*")
    )


# Reference statement, in DuckDB SQL over the input tables, of the landing inventory.
LANDING_INVENTORY_SQL = """
SELECT 'race_results' AS table_name, source_file, count(*) AS row_count, min(loaded_at) AS loaded_at
FROM race_results GROUP BY source_file
UNION ALL
SELECT 'result_lines', source_file, count(*), CAST(NULL AS TIMESTAMPTZ) FROM result_lines GROUP BY source_file
"""
