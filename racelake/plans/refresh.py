"""One incremental refresh of every layer, from landed files to the marts.

    landed results  --stream--> bronze_results --stream--> silver_results --stream--> fct_result
    landed codes    --stream--> bronze_codes, bronze_codes_old (snapshot for silver)
    silver + fact   --batch---> dim_event, dim_date, dim_athlete --> three marts

Streams append only what landed since their checkpoint, so a rerun without new input
changes nothing; dimensions and marts are recomputed from the stored silver and fact
and overwritten. Every layer is read back from storage, which keeps each job's lineage
short and lets any step be rerun alone after a failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CURRENT_CODES_SCHEMA, HISTORICAL_CODES_SCHEMA
from ..streaming.ingest import ingest_codes, ingest_results
from ..streaming.layers import read_silver, update_fact, update_silver
from ..streaming.sinks import refresh_table
from .gold import Star, build_star

LAYER_TABLES = [
    "bronze_results",
    "bronze_codes",
    "bronze_codes_old",
    "silver_results",
    "fct_result",
    "dim_event",
    "dim_date",
    "dim_athlete",
    "mart_distance",
    "mart_length",
    "mart_athlete_year",
]


@dataclass
class Landing:
    """Landing folders of the three feeds and the format their files are in."""

    results: str
    codes: str
    codes_old: str
    file_format: str = "csv"
    results_files_per_batch: int | None = None


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _checkpoint(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_checkpoints/{name}"


def _read_codes(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_location(root, name))


def refresh_layers(spark: SparkSession, landing: Landing, root: str) -> DataFrame:
    """Run every layer once and return (table_name, row_count) for the 11 tables."""
    def loc(name: str) -> str:
        return table_location(root, name)

    ingest_results(
        spark, landing.results, loc("bronze_results"), _checkpoint(root, "bronze_results"),
        landing.file_format, landing.results_files_per_batch,
    )
    ingest_codes(spark, landing.codes, loc("bronze_codes"), _checkpoint(root, "bronze_codes"), False, landing.file_format)
    ingest_codes(spark, landing.codes_old, loc("bronze_codes_old"), _checkpoint(root, "bronze_codes_old"), True, landing.file_format)

    current = _read_codes(spark, root, "bronze_codes", CURRENT_CODES_SCHEMA)
    historical = _read_codes(spark, root, "bronze_codes_old", HISTORICAL_CODES_SCHEMA)
    update_silver(spark, loc("bronze_results"), current, historical, loc("silver_results"), _checkpoint(root, "silver_results"), landing.results_files_per_batch)
    update_fact(spark, loc("silver_results"), loc("fct_result"), _checkpoint(root, "fct_result"), landing.results_files_per_batch)

    silver = read_silver(spark, loc("silver_results"))
    fact = spark.read.parquet(loc("fct_result"))
    star = build_star(silver, fact)
    for name, table in (("dim_event", star.dim_event), ("dim_date", star.dim_date), ("dim_athlete", star.dim_athlete)):
        refresh_table(table, loc(name))
    stored = Star(
        fact=fact,
        dim_event=spark.read.parquet(loc("dim_event")),
        dim_date=spark.read.parquet(loc("dim_date")),
        dim_athlete=spark.read.parquet(loc("dim_athlete")),
    )
    refresh_table(stored.mart_distance(), loc("mart_distance"))
    refresh_table(stored.mart_length(), loc("mart_length"))
    refresh_table(stored.mart_athlete_year(), loc("mart_athlete_year"))
    return layer_sizes(spark, root)


def layer_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each stored layer table."""
    counts = None
    for name in LAYER_TABLES:
        one = spark.read.parquet(table_location(root, name)).agg(F.count(F.lit(1)).alias("row_count"))
        one = one.select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
