"""Column functions against plain Python on generated text (one Spark job per property)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelflow.functions.classify import property_type, property_type_flag
from parcelflow.functions.dates import parse_compact_date
from parcelflow.functions.numbers import decimal_to_double, exact_decimal, round_half_even_long
from parcelflow.functions.text import clean_text, strip_ws, upper_strip
from tests import reference_parser as P

ALPHABET = st.sampled_from(list("0123456789AbBvV .-+eE/;\t\r\n\x0b  　﻿ß"))
TEXT = st.one_of(st.none(), st.text(ALPHABET, max_size=12))
SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _py_type(section, street, cat):
    v = cat is not None and P.strip(cat).upper() == "V"
    u = section is not None
    t = street is not None and re.match(r"^[0-9]+[ \t\n\f\r]?[A-Z]", P.strip(street).upper())
    if v:
        kind = "Vacant Land"
    elif u:
        kind = "UNIT/APARTMENT"
    elif t:
        kind = "Townhouse"
    else:
        kind = "HOUSE"
    flag = ("UNIT_WITH_VACANTLAND_FLAG" if v and u else
            "TOWNHOUSE_WITH_VACANTLAND_FLAG" if v and t else
            "TOWNHOUSE_WITH_UNIT_FLAG" if u and t else None)
    return kind, flag


@SETTINGS
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=200))
def test_classifier_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "s string, n string, c string")
    got = df.select(property_type(F.col("s"), F.col("n"), F.col("c")).alias("t"),
                    property_type_flag(F.col("s"), F.col("n"), F.col("c")).alias("f")).collect()
    assert [(r.t, r.f) for r in got] == [_py_type(*r) for r in rows]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_text_cleaning_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(strip_ws(F.col("v")).alias("s"), clean_text(F.col("v")).alias("c"),
                    upper_strip(F.col("v")).alias("u")).collect()
    exp = [(None, None, None) if v is None else (P.strip(v), P.strip(v) or None, P.strip(v).upper())
           for v in values]
    assert [(r.s, r.c, r.u) for r in got] == exp


@SETTINGS
@given(st.lists(st.one_of(st.text(ALPHABET, max_size=10),
                          st.floats(allow_nan=True, allow_infinity=True).map(repr),
                          st.decimals(allow_nan=False, allow_infinity=False).map(str)),
                min_size=1, max_size=200))
def test_number_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(round_half_even_long(decimal_to_double(strip_ws(F.col("v")))))
           .collect()]
    assert got == [P._round_even(v) for v in values]


def test_values_at_the_edges(spark):
    numbers = {"9223372036854775807": 2**63 - 1, "9223372036854775808": None, "9007199254740993": 9007199254740993,
               "2.5": 2, "3.5": 4, "1e3": 1000, "-0.5": 0, "x": None}
    got = spark.createDataFrame([(v,) for v in numbers], "v string").select(
        "v", round_half_even_long(exact_decimal(F.col("v"))).alias("n")).collect()
    assert {r.v: r.n for r in got} == numbers
    dates = spark.createDataFrame([("20240101",), ("20240101\r",), ("20240101\x85",), ("20240101\n",)], "v string")
    assert [r.d is not None for r in dates.select(parse_compact_date(F.col("v")).alias("d")).collect()] == [
        True, False, False, False]
