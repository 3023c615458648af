"""The JVM compiles no method of more than 8,000 bytes, so no step may generate a longer one."""

import re

from racelake.plans.silver import silver_results
from racelake.schemas import BRONZE_SCHEMA, CURRENT_CODES_SCHEMA, HISTORICAL_CODES_SCHEMA


def test_cleaning_can_be_compiled(spark, tmp_path, capsys):
    spark.createDataFrame([], BRONZE_SCHEMA).write.parquet(f"{tmp_path}/results")
    raw = spark.read.schema(BRONZE_SCHEMA).parquet(f"{tmp_path}/results")
    silver = silver_results(raw, spark.createDataFrame([], CURRENT_CODES_SCHEMA), spark.createDataFrame([], HISTORICAL_CODES_SCHEMA))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans show no code before they run
    try:
        silver.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall("maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
