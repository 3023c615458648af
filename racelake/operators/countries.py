"""Country-code lists: the name lookup, the code inventory and code resolution.

The lookup holds one row per (country name, code) pair over the IOC, ISO and FIFA
columns of the current and historical lists. It is unique on the pair, not on the
code, so a code with two names resolves to two rows and doubles the rows it joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CODE_SYSTEMS
from .joins import broadcast_if_bounded

MISSING_TEXT = "NA"  # how the code lists write a missing value
UNKNOWN = "unknown"


def _codes_of(codes: DataFrame) -> DataFrame:
    """(Country, code) for each code column of one list, code upper-cased.
    One scan: the three code columns are unpivoted with an array explode."""
    return codes.select(
        F.col("Country").alias("country"),
        F.explode(F.array(*[F.upper(F.col(c)) for c in CODE_SYSTEMS])).alias("code"),
    )


def country_lookup(current: DataFrame, historical: DataFrame) -> DataFrame:
    """Distinct (country, code) pairs of both lists, without NULL or 'NA' on either side."""
    pairs = _codes_of(current).unionByName(_codes_of(historical))
    usable = (
        F.col("country").isNotNull()
        & (F.col("country") != MISSING_TEXT)
        & F.col("code").isNotNull()
        & (F.col("code") != MISSING_TEXT)
    )
    return pairs.filter(usable).distinct()


def known_codes(current: DataFrame, historical: DataFrame) -> DataFrame:
    """Every distinct upper-cased non-NULL code of either list, 'NA' included."""
    return (
        _codes_of(current)
        .unionByName(_codes_of(historical))
        .select("code")
        .filter(F.col("code").isNotNull())
        .distinct()
    )


def _raw_codes(raw: DataFrame) -> DataFrame:
    return raw.select(F.upper("athlete_country").alias("code"), "athlete_id").filter(F.col("code").isNotNull())


def unmatched_codes(raw: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct upper-cased athlete codes that neither list knows."""
    codes = _raw_codes(raw).select("code").distinct()
    return codes.join(broadcast_if_bounded(known), "code", "left_anti")


def unmatched_code_counts(raw: DataFrame, known: DataFrame) -> DataFrame:
    """Per unknown athlete code: result rows and distinct athletes."""
    return (
        _raw_codes(raw)
        .join(broadcast_if_bounded(known), "code", "left_anti")
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("result_rows"), F.count_distinct("athlete_id").alias("athletes"))
    )


def suggested_countries(raw: DataFrame, known: DataFrame, lookup: DataFrame) -> DataFrame:
    """Countries for every athlete code that no list knows, from the codes the same athletes
    have in other rows: how many of the code's athletes support each country, most first.
    A code without any supported country has one row of its own."""
    pairs = _raw_codes(raw).distinct()
    unknown = pairs.join(broadcast_if_bounded(known), "code", "left_anti")
    codes = unknown.groupBy("code").agg(F.count("athlete_id").alias("_all"))
    countries = pairs.filter(F.col("athlete_id").isNotNull()).join(broadcast_if_bounded(lookup), "code").select("athlete_id", "country").distinct()
    support = unknown.join(countries, "athlete_id").groupBy("code", "country").agg(F.count(F.lit(1)).alias("athletes"))
    order = Window.partitionBy("code").orderBy(F.desc("athletes"), "country")
    ranked = support.withColumn("preference", F.row_number().over(order))
    athletes = F.coalesce("athletes", F.lit(0))
    share = F.coalesce(F.try_divide(athletes, F.col("_all")), F.lit(0.0))
    return codes.join(ranked, "code", "left").select("code", "country", athletes.alias("athletes"), share.alias("share"), "preference")


def resolve_country(df: DataFrame, lookup: DataFrame, code_col: str, out_col: str, checked: bool = False) -> DataFrame:
    """Add out_col, the country name of df[code_col], matched exactly against the
    lookup's upper-cased codes; 'unknown' when nothing matches. A code with several
    names yields one row per name. The lookup is broadcast after a size check, unless
    the caller already checked it (checked=True) with broadcast_if_bounded."""
    names = lookup.select(F.col("code").alias("_lookup_code"), F.col("country").alias(out_col))
    names = names if checked else broadcast_if_bounded(names)
    joined = df.join(names, F.col(code_col) == F.col("_lookup_code"), "left")
    return joined.drop("_lookup_code").withColumn(out_col, F.coalesce(F.col(out_col), F.lit(UNKNOWN)))


# Reference statements, in DuckDB SQL over the input tables, of what the code-list
# queries return. The test suite runs them and compares their rows with Spark's.

_LIST_CODES = """
    SELECT Country AS country, upper(code) AS code
    FROM (
        SELECT Country, IOC, ISO, FIFA FROM country_codes
        UNION ALL
        SELECT Country, IOC, ISO, FIFA FROM country_codes_old
    ) UNPIVOT INCLUDE NULLS (code FOR system IN (IOC, ISO, FIFA))
"""

COUNTRY_LOOKUP_SQL = f"""
SELECT DISTINCT country, code
FROM ({_LIST_CODES})
WHERE country IS NOT NULL AND country <> 'NA' AND code IS NOT NULL AND code <> 'NA'
"""

KNOWN_CODES_SQL = f"""
SELECT DISTINCT code FROM ({_LIST_CODES}) WHERE code IS NOT NULL
"""

UNMATCHED_CODES_SQL = f"""
SELECT DISTINCT upper(athlete_country) AS code
FROM race_results
WHERE athlete_country IS NOT NULL
  AND upper(athlete_country) NOT IN ({KNOWN_CODES_SQL})
"""

UNMATCHED_CODE_COUNTS_SQL = f"""
SELECT upper(athlete_country) AS code, count(*) AS result_rows, count(DISTINCT athlete_id) AS athletes
FROM race_results
WHERE athlete_country IS NOT NULL
  AND upper(athlete_country) NOT IN ({KNOWN_CODES_SQL})
GROUP BY upper(athlete_country)
"""

ATHLETE_COUNTRY_NAMES_SQL = f"""
SELECT r.athlete_country, coalesce(l.country, 'unknown') AS athlete_country_name
FROM (SELECT DISTINCT athlete_country FROM race_results) r
LEFT JOIN ({COUNTRY_LOOKUP_SQL}) l ON r.athlete_country = l.code
"""

EVENT_COUNTRY_NAMES_SQL = f"""
SELECT r.event_name, r.event_country_code, coalesce(l.country, 'unknown') AS event_country
FROM (
    SELECT event_name, regexp_extract(event_name, '\\(([A-Za-z]+)\\)', 1) AS event_country_code
    FROM (SELECT DISTINCT event_name FROM race_results WHERE event_name IS NOT NULL)
) r
LEFT JOIN ({COUNTRY_LOOKUP_SQL}) l ON r.event_country_code = l.code
"""
