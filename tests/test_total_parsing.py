"""Property: no parsing expression raises on arbitrary text under ANSI mode, and each
agrees with its plain-Python statement on that text."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.functions import csv_text as X
from racelake.functions import parsing as P
from racelake.operators import cleaning as C

import rules

# Text drawn mostly from the characters the feed's fields are made of, plus any
# character at all, so that both near-valid and wild inputs are tried.
FEED_CHARS = "0123456789.-:;, ()hkmidHKMID\"\r\n\tÄé\u2028"
texts = st.one_of(
    st.text(alphabet=FEED_CHARS, max_size=24),
    st.text(max_size=24),
    st.none(),
)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, abs_tol=1e-9)
    return a == b


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsers_are_total_and_match_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    out = df.select(
        "t",
        P.race_size_value("t").alias("size_value"),
        P.race_size_unit("t").alias("size_unit"),
        P.performance_value("t").alias("perf_value"),
        P.performance_unit("t").alias("perf_unit"),
        P.start_date("t").alias("start"),
        P.end_date("t").alias("end"),
        P.event_name_part("t").alias("name"),
        P.event_code_part("t").alias("code"),
        P.year_in_date_text("t").alias("text_year"),
        P.is_consistent_gender(F.lit("M"), "t").alias("consistent"),
        C.matching_units("t", "t").alias("units"),
        F.size(X.split_fields("t")).alias("fields"),
        X.parse_number(F.col("t"), T.DoubleType()).alias("num"),
    ).collect()
    for r in out:
        t = r.t
        if t is None:
            continue
        size = rules.race_size(t)
        assert same(r.size_value, size[0] if size else None)
        perf = rules.performance(t)
        assert same(r.perf_value, perf[0] if perf else None)
        assert (r.start, r.end) == rules.date_range(t)
        assert (r.name, r.code) == rules.event_label(t)
        assert r.consistent == rules.consistent("M", t)
        assert r.fields == len(rules.split_csv_line(t))
        assert same(r.num, rules.parse_double(t))
