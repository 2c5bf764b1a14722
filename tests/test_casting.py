"""Null tokens and the lenient casts, row by row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.casting import lenient_double, lenient_timestamp_ntz, null_tokens_to_null
from ledgerflow.schema import NULL_TOKENS


def one(spark, fn, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(fn(F.col("v")).alias("x")).collect()[0].x


@pytest.mark.parametrize("token", NULL_TOKENS)
def test_every_null_token_becomes_null(spark, token):
    assert one(spark, null_tokens_to_null, token) is None


@pytest.mark.parametrize("value", [" NA", "Na", "N.A.", "NA ", "nul", "0", "-"])
def test_other_text_is_kept(spark, value):
    assert one(spark, null_tokens_to_null, value) == value


@pytest.mark.parametrize(
    "text,value",
    [
        ("3", 3.0),
        (" 3 ", 3.0),
        ("1299.9", 1299.9),
        ("1299.90", 1299.9),
        ("4.749000e+02", 474.9),
        ("-10", -10.0),
        ("+2", 2.0),
        (".5", 0.5),
        ("2.", 2.0),
        ("1E3", 1000.0),
    ],
)
def test_plain_numbers_parse(spark, text, value):
    assert one(spark, lenient_double, text) == value


@pytest.mark.parametrize(
    "text", ["1299,90", "2 un", "dois", "inf", "-inf", "Infinity", "NaN", "3.0.1", "--", "x", "1d", "0x1p3", "1e400", ""]
)
def test_other_numbers_are_null(spark, text):
    assert one(spark, lenient_double, text) is None


@pytest.mark.parametrize(
    "text,value",
    [
        ("2025-01-05", dt.datetime(2025, 1, 5)),
        ("2025-01-05 00:00:00", dt.datetime(2025, 1, 5)),
        ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ],
)
def test_real_dates_parse(spark, text, value):
    assert one(spark, lenient_timestamp_ntz, text) == value


@pytest.mark.parametrize(
    "text",
    ["2025-02-30", "2024-13-05", "24/04/2025", "2025", "2025-1-5", " 2025-01-05", "2025-01-05 24:00:00",
     "2025-01-05 10:00:60", "2023-02-29", "2025-01-05T00:00:00"],
)
def test_other_dates_are_null(spark, text):
    assert one(spark, lenient_timestamp_ntz, text) is None


def test_date_type_is_zone_less(spark):
    df = spark.createDataFrame([("2025-01-05",)], "v string").select(lenient_timestamp_ntz(F.col("v")).alias("x"))
    assert df.dtypes == [("x", "timestamp_ntz")]


def test_a_line_break_after_a_value_makes_it_unreadable(spark):
    row = spark.createDataFrame([("12\n", "2025-01-02\n", "2025-01-02 10:11:12\n")], "number string, day string, moment string")
    assert row.select(lenient_double(F.col("number")), *[lenient_timestamp_ntz(F.col(c)) for c in ("day", "moment")]).first() == (None, None, None)
