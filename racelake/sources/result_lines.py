"""Typed rows from the raw text lines of landed results CSV files.

Input: one row per physical line (source_file, line_no, line). Line 1 of every file is
its header; empty lines carry nothing. Each other line is split on commas outside
double quotes. A line with exactly the 13 feed fields becomes one typed row, mapped by
position; any other line goes to a quarantine with its file and line number, so a bad
line is kept for inspection and never fails the load. Lines are independent, so the
work is spread over all tasks however the files are sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import csv_text as X
from ..schemas import FEED_FIELDS

HEADER_LINE = 1
QUARANTINE_COLUMNS = ["source_file", "line_no", "line", "field_count"]


def split_data_lines(lines: DataFrame) -> DataFrame:
    """Non-header, non-empty lines with their raw fields and field count."""
    text = X.without_trailing_cr("line")
    data = lines.filter(F.col("line_no") != HEADER_LINE).withColumn("_text", text).filter(F.col("_text") != "")
    fields = X.split_fields("_text")
    return data.withColumn("_fields", fields).withColumn("field_count", F.size("_fields"))


def inferred_types(lines: DataFrame) -> DataFrame:
    """Per field position 1-13: the narrowest of int, bigint, double and string that
    holds every non-empty field of the well-formed data lines.

    One aggregation computes the widest rank of every position at once; no row is
    exploded or shuffled.
    """
    good = split_data_lines(lines).filter(F.col("field_count") == len(FEED_FIELDS))
    ranks = [F.max(X.type_rank(X.field_text(F.get(F.col("_fields"), i)))).alias(f"p{i + 1}") for i in range(len(FEED_FIELDS))]
    widest = good.agg(*ranks)
    names = F.array(*[F.lit(t) for t in X.TYPE_RANKS])
    rows = [
        F.struct(
            F.lit(i + 1).alias("column_position"),
            F.coalesce(F.get(names, F.col(f"p{i + 1}")), F.lit("string")).alias("inferred_type"),
        )
        for i in range(len(FEED_FIELDS))
    ]
    return widest.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def header_names(lines: DataFrame) -> DataFrame:
    """Every comma-separated field of each file's header line, as original_name."""
    headers = lines.filter(F.col("line_no") == HEADER_LINE).select(X.without_trailing_cr("line").alias("_h"))
    return headers.select(F.explode(F.split("_h", ",", -1)).alias("original_name"))


TYPED, QUARANTINED = "typed", "quarantined"


def load_result_lines(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Split and type every data line once and write the outcome as one Parquet table
    partitioned by `outcome`: typed rows under outcome=typed (feed columns set),
    malformed lines under outcome=quarantined (file, line number, text and field
    count). Returns the typed rows; `quarantine(spark, path)` reads the others.
    """
    split = split_data_lines(lines)
    good = F.col("field_count") == len(FEED_FIELDS)
    typed_columns = []
    for i, (name, data_type) in enumerate(FEED_FIELDS):
        text = X.field_text(F.get(F.col("_fields"), i))
        value = text if isinstance(data_type, T.StringType) else X.parse_number(text, data_type)
        typed_columns.append(F.when(good, value.cast(data_type)).alias(name))
    staged = split.select(
        *typed_columns,
        "source_file",
        "line_no",
        F.when(~good, F.col("line")).alias("line"),
        "field_count",
        F.when(good, F.lit(TYPED)).otherwise(F.lit(QUARANTINED)).alias("outcome"),
    )
    staged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return typed_table(spark, path)


def typed_table(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of a loaded lines table (only its typed partition is read)."""
    stored = spark.read.parquet(path)
    return stored.filter(F.col("outcome") == TYPED).select(*[n for n, _ in FEED_FIELDS], "source_file", "line_no")


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines of a loaded lines table, with file and line number."""
    stored = spark.read.parquet(path)
    return stored.filter(F.col("outcome") == QUARANTINED).select(*QUARANTINE_COLUMNS)
