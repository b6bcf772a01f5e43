"""Column expressions on hand-built values, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketlake.functions.arrays import left_pad, pad_mask
from marketlake.functions.dates import is_valid_mdy, parse_mdy, require_date
from marketlake.functions.money import revenue_matches, safe_ratio


def test_parse_mdy_is_strict(spark):
    cases = {
        "1/2/2016": dt.date(2016, 1, 2), "01/02/2016": dt.date(2016, 1, 2), "12/31/1999": dt.date(1999, 12, 31),
        "2/29/2016": dt.date(2016, 2, 29), "2/29/2015": None, "13/1/2016": None, "2/30/2016": None,
        "2016-01-02": None, " 1/2/2016": None, "1/2/16": None, "1/2/2016x": None, "": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (r.d, r.ok) for r in df.select("s", parse_mdy("s").alias("d"), is_valid_mdy("s").alias("ok")).collect()}
    assert {k: v[0] for k, v in got.items()} == cases
    assert {k: v[1] for k, v in got.items()} == {k: v is not None for k, v in cases.items()}


def test_require_date_fails_the_job_on_bad_text(spark):
    df = spark.createDataFrame([("1/2/2016",), ("2/30/2016",)], "s string")
    with pytest.raises(PySparkException):
        df.select(require_date(parse_mdy("s"), "s", "order_date")).collect()
    ok = spark.createDataFrame([("1/2/2016",)], "s string").select(require_date(parse_mdy("s"), "s", "d").alias("d"))
    assert ok.first().d == dt.date(2016, 1, 2)


def test_revenue_matches_in_cents(spark):
    rows = [(3, 1.10, 3.30), (3, 1.10, 3.31), (7, 437.2, 3060.4), (None, 1.0, 1.0), (2, 0.005, 0.01)]
    df = spark.createDataFrame(rows, "units_sold int, unit_price double, total_revenue double")
    assert [r.ok for r in df.select(revenue_matches().alias("ok")).collect()] == [True, False, True, False, True]


def test_safe_ratio_nulls_zero_denominators(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (None, 1.0)], "a double, b double")
    assert [r.r for r in df.select(safe_ratio("a", "b").alias("r")).collect()] == [0.5, None, None]


def test_left_pad_and_mask(spark):
    df = spark.createDataFrame([([1, 2],), ([1, 2, 3, 4, 5],), ([],)], "xs array<bigint>")
    got = [(r.p, r.m) for r in df.select(left_pad(F.col("xs"), 4).alias("p"), pad_mask(F.col("xs"), 4).alias("m")).collect()]
    assert got == [
        ([-1, -1, 1, 2], [False, False, True, True]),
        ([2, 3, 4, 5], [True, True, True, True]),
        ([-1, -1, -1, -1], [False, False, False, False]),
    ]
