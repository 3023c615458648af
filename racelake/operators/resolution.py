"""Resolution tables: each distinct raw code or athlete with what the lookup makes of it.

Raw values are made distinct first, so the broadcast lookup join and the key hashing
run once per distinct value, not once per result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions import parsing as P
from .countries import resolve_country


def athlete_country_names(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each distinct athlete code (NULL included) with each name it resolves to;
    'unknown' when none. Codes are matched exactly: only the lookup is upper-case."""
    codes = raw.select("athlete_country").distinct()
    return resolve_country(codes, lookup, "athlete_country", "athlete_country_name")


def event_country_names(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each distinct race label with its host code and each name it resolves to."""
    labels = raw.select("event_name").filter(F.col("event_name").isNotNull()).distinct()
    coded = labels.withColumn("event_country_code", P.event_code_part("event_name"))
    return resolve_country(coded, lookup, "event_country_code", "event_country")


def athlete_keys(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each distinct (source id, birth year, gender, code) with each resolved country
    name and the athlete key built from them."""
    athletes = raw.select("athlete_id", "athlete_year_of_birth", "athlete_gender", "athlete_country").distinct()
    named = resolve_country(athletes, lookup, "athlete_country", "athlete_country_name")
    return named.select(
        F.col("athlete_id").alias("source_athlete_id"),
        "athlete_year_of_birth",
        "athlete_gender",
        "athlete_country",
        "athlete_country_name",
        K.athlete_key("athlete_id", "athlete_year_of_birth", "athlete_gender", "athlete_country_name").alias("athlete_id"),
    )


def result_keys(silver: DataFrame) -> DataFrame:
    """Each distinct (athlete key, event key) of silver with its result key."""
    pairs = silver.select("athlete_id", "event_id").distinct()
    return pairs.withColumn("result_id", K.result_key("athlete_id", "event_id"))
