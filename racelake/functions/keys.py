"""Surrogate keys of the star schema.

A key is the absolute value of Spark's 64-bit xxHash (seed 42) over the UTF-8 text of
its parts joined by '||'. The hash is computed on executors from the row alone, so a
key is stable across runs, partitions and clusters, and needs no shuffle or sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FEED_FIELDS
from .parsing import col

KEY_SEPARATOR = "||"
_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1
_ZEROS = 400
_DOUBLES = {name for name, kind in FEED_FIELDS if kind == T.DoubleType()}


def hash_text(text: Column) -> Column:
    """Signed 64-bit xxHash64 (seed 42) of a string's UTF-8 bytes."""
    return F.xxhash64(text)


def surrogate_key(*parts: str | Column) -> Column:
    """Absolute xxHash64 of the parts joined by '||'. Parts must be non-NULL text.

    The one hash value without a positive counterpart (the smallest long) maps to the
    largest long instead of raising an overflow error under ANSI mode.
    """
    h = hash_text(F.concat_ws(KEY_SEPARATOR, *[col(p) for p in parts]))
    return F.when(h == F.lit(_LONG_MIN), F.lit(_LONG_MAX)).otherwise(F.abs(h))


def content_digest(columns: Sequence[str]) -> Column:
    """16 bytes of SHA-256 that tell rows apart by all values of feed columns. Rows have equal digests when grouping by the columns puts them together. Where only that
    matters, moving and sorting digests is far cheaper than the columns."""
    # Adding 0 makes -0.0 the same as 0.0.
    texts = [(F.col(c) + F.lit(0.0) if c in _DOUBLES else F.col(c)).cast("string") for c in columns]
    # Lengths keep neighbouring values apart, and a missing one from an empty one.
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.substring(F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256)), 1, 16)


def date_text(d: str | Column) -> Column:
    """A date as yyyy-MM-dd."""
    return col(d).cast("string")


def plain_number(x: str | Column) -> Column:
    """A number's text without an exponent; a double keeps at least one fractional digit,
    as in '1980.0', '19800101.0' and '0.00001'. The digits are those Spark writes; only
    the decimal point moves, so no value is too large or too small.

    Each part is named once, which keeps the generated code short: the JVM never compiles
    a method of more than 8,000 bytes, and then the whole step of a query runs uncompiled.
    """
    text = col(x).cast("string")
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    # More zeros on either side than a double's point can move.
    padded = F.concat(F.lit("0" * _ZEROS), digits, F.lit("0" * _ZEROS))
    pointed = F.overlay(padded, F.lit("."), exponent + (_ZEROS + 2), F.lit(0))
    moved = F.regexp_extract(pointed, r"^0*([0-9]+\.[0-9]+?)0*\z", 1)
    return F.when(text.contains("E"), F.concat(sign, moved)).otherwise(text)


def number_text_or_zero(x: str | Column) -> Column:
    """plain_number, or '0.0' when NULL."""
    return F.coalesce(plain_number(x), F.lit("0.0"))


def date_key(start: str | Column, end: str | Column) -> Column:
    """Key of a date range: start and end dates."""
    return surrogate_key(date_text(start), date_text(end))


def event_key(name_of_event: str | Column, start: str | Column) -> Column:
    """Key of a race edition: parsed name and start date."""
    return surrogate_key(col(name_of_event), date_text(start))


def athlete_key(
    source_id: str | Column,
    birth_year: str | Column,
    gender: str | Column,
    country_name: str | Column,
) -> Column:
    """Key of an athlete: source id, birth year, gender word and country name.

    The gender part is 'male' for the feed's code M and 'female' for any other code;
    the country part is the trimmed, lower-cased name, or 'unknown'.
    """
    gender_word = F.when(col(gender) == "M", F.lit("male")).otherwise(F.lit("female"))
    country = F.coalesce(F.lower(F.trim(col(country_name))), F.lit("unknown"))
    return surrogate_key(number_text_or_zero(source_id), number_text_or_zero(birth_year), gender_word, country)


def result_key(athlete_id: str | Column, event_id: str | Column) -> Column:
    """Key of an athlete's result in a race edition: athlete key and event key."""
    return surrogate_key(col(athlete_id).cast("string"), col(event_id).cast("string"))
