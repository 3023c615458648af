"""Snake-case column names for feed headers.

A header is stripped, case-folded with full Unicode case folding, then each run of '/'
and then each run of white space becomes '_': 'Event distance/length' becomes
'event_distance_length'. The rule is idempotent and ignores case and outer spaces.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SLASH_RUN = re.compile(r"/+")
_SPACE_RUN = re.compile(r"\s+")


def snake_case(name: str) -> str:
    """Snake-case form of one header name."""
    folded = name.strip().casefold()
    return _SPACE_RUN.sub("_", _SLASH_RUN.sub("_", folded))


@F.pandas_udf(T.StringType())
def snake_case_column(names: pd.Series) -> pd.Series:
    """Vectorised snake_case over a column of header names (NULL stays NULL).

    Spark's lower() is not full Unicode case folding, so this small helper runs in
    Python; it is applied to distinct header names only, never to data rows.
    """
    return names.map(lambda n: None if n is None else snake_case(n))


def normalize_column(names: str | Column) -> Column:
    return snake_case_column(F.col(names) if isinstance(names, str) else names)
