"""Results without resent copies, kept up to date as files land.

Rows that agree in all feed columns are one result, sent again. A batch is reduced to its
distinct results, each with its first arrival, and those that an earlier batch stored are
left out, however late a copy lands. Files must be read in the order they landed, which the
file source does; copies in one batch may come in any order.

The table stores a digest of the feed columns beside each result. A batch reads only the
digests of the history, 16 bytes a result, and nothing has to stay in memory between runs.
Every batch has a folder of its own and looks only at the folders of batches before it, so a
batch that is run again gives the same rows and replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import content_digest
from ..schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, FEED_COLUMNS
from .sinks import run_to_end

_STORED_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("digest", T.BinaryType())])
_READ_SCHEMA = T.StructType([*_STORED_SCHEMA.fields, T.StructField("batch", T.LongType())])


def update_distinct_results(results: DataFrame, table_path: str, checkpoint_path: str) -> None:
    """Append the new distinct results of a stream of bronze rows, each with the source_file
    and loaded_at of its first arrival, to the table."""
    spark = results.sparkSession
    spark.createDataFrame([], _STORED_SCHEMA).write.mode("ignore").parquet(f"{table_path}/batch=-1")
    arrival = F.struct("loaded_at", "source_file", *FEED_COLUMNS)

    def store(batch: DataFrame, number: int) -> None:
        first = batch.groupBy(content_digest(FEED_COLUMNS).alias("digest")).agg(F.min(arrival).alias("_first"))
        stored = spark.read.schema(_READ_SCHEMA).parquet(table_path)
        new = first.join(stored.filter(F.col("batch") < number).select("digest"), "digest", "left_anti")
        new.select("_first.*", "digest").write.mode("overwrite").parquet(f"{table_path}/batch={number}")

    writer = results.writeStream.option("checkpointLocation", checkpoint_path)
    run_to_end(results, writer.foreachBatch(store))


def read_distinct_results(spark: SparkSession, table_path: str) -> DataFrame:
    """The distinct results stored so far."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(table_path).select(*BRONZE_COLUMNS)
