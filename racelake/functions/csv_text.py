"""Expressions that read comma-separated text lines without leaving the JVM.

A line is split on commas outside double quotes; a field wrapped in quotes loses them
and a doubled quote inside becomes one. Numeric fields are parsed strictly after
surrounding spaces are removed: a value that is not a number of the column's type is
NULL instead of an error, so one bad cell never fails a job or drops its line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .parsing import col

# Marks a comma between fields while a line is split. Where the text itself has the mark's
# first character, it is followed by another letter until the line is split.
_MARK = "\uffff"
_FIELD_END, _MARK_IN_TEXT = _MARK + "e", _MARK + "t"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Ranks of inferred types, narrowest first.
TYPE_RANKS = ["int", "bigint", "double", "string"]


def without_trailing_cr(line: str | Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.regexp_replace(col(line), r"\r\z", "")


def split_fields(line: str | Column) -> Column:
    """Array of the raw fields of a line, split on commas outside double quotes.

    Between quotes, every other part of the line is outside them; commas are marked
    there only. The time taken grows with the line's length, whatever it holds.
    """
    text = F.replace(col(line), F.lit(_MARK), F.lit(_MARK_IN_TEXT))
    parts = F.transform(
        F.split(text, '"', -1), lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(_FIELD_END))).otherwise(part)
    )
    fields = F.split(F.array_join(parts, '"'), _FIELD_END, -1)
    restored = F.transform(fields, lambda field: F.replace(field, F.lit(_MARK_IN_TEXT), F.lit(_MARK)))
    return F.when(col(line).contains(_MARK), restored).otherwise(fields)


def unquote(field: Column) -> Column:
    """A field wrapped in double quotes loses them and '""' inside becomes '"'."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def field_text(field: Column) -> Column:
    """Unquoted field text; an empty field is NULL."""
    v = unquote(field)
    return F.when(v != "", v)


def parse_number(text: Column, data_type: T.DataType) -> Column:
    """Strict numeric parse of a field's text; NULL when it is not such a number."""
    t = F.trim(text)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(data_type))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(data_type))
    return text


def type_rank(text: Column) -> Column:
    """Narrowest type of a non-empty field as an index into TYPE_RANKS; NULL for an
    empty field, which says nothing about the column's type."""
    t = F.trim(text)
    is_integer = t.rlike(INTEGER_PATTERN)
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(is_integer & t.try_cast("int").isNotNull(), F.lit(0))
        .when(is_integer & t.try_cast("bigint").isNotNull(), F.lit(1))
        .when(is_integer | t.rlike(DECIMAL_PATTERN), F.lit(2))
        .otherwise(F.lit(3))
    )
