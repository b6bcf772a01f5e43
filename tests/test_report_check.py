"""Comparing reports row for row within a tolerance."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from marketlake.plans import report_check
from marketlake.sources.tables import SALES_SCHEMA, read_sales

SCHEMA = "name string, n int, a double, b double, list array<double>"


def _differences(spark, table, copy):
    return tuple(report_check.count_differences(spark.createDataFrame(table, SCHEMA), spark.createDataFrame(copy, SCHEMA)).first())


def test_rows_pair_off_within_the_tolerance(spark):
    rows = [("x", 1, 0.1 + 0.2, 5e12, [1.0, None]), ("x", 1, 0.3, None, None), ("x", 1, 0.3, None, None), (None, None, None, 2.0, []),
            ("y", 2, 1.0, 7.0, [0.5]), ("y", 2, 1.0 + 1e-12, 3.0, [0.5])]
    noisy = [(n, i, a and a * (1 + 1e-13), b and b * (1 - 1e-13), v) for n, i, a, b, v in rows]
    # The two "y" rows sort the other way round by their first number after the noise.
    noisy[4], noisy[5] = ("y", 2, 1.0 + 1e-12, 7.0, [0.5]), ("y", 2, 1.0, 3.0, [0.5])
    assert _differences(spark, rows, noisy) == (6, 0, 0)
    assert _differences(spark, rows, rows[:2] + rows[3:]) == (6, 1, 0)
    assert _differences(spark, rows, [*rows, rows[1]]) == (6, 0, 1)
    for changed in (("x", 1, 0.3 + 1e-6, 5e12, [1.0, None]), ("X", 1, 0.3, 5e12, [1.0, None]), ("x", None, 0.3, 5e12, [1.0, None]),
                    ("x", 1, 0.3, 5e12 + 1e4, [1.0, None]), ("x", 1, 0.3, 5e12, [1.0, 0.0]), ("x", 1, 0.3, 5e12, [1.0])):
        assert _differences(spark, rows, [changed, *rows[1:]]) == (6, 1, 1)
    assert _differences(spark, [], []) == (0, 0, 0)


def test_cached_reports_are_equal_and_the_cache_is_released(spark, data_dir):
    rows = report_check.sales_report_cached_equivalence_job(spark, data_dir).collect()
    assert len(rows) == 7 and all(r.equal and r.n_plain_only == r.n_cached_only == 0 for r in rows)
    assert all(r.n_rows > 0 for r in rows)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_a_report_that_differs_fails_the_run(spark, small_dir, monkeypatch):
    def wrong(sales):
        return report_check_enrich(sales).withColumn("total_profit", report_check.F.col("total_profit") + 1)

    report_check_enrich = report_check.enrich_sales
    monkeypatch.setattr(report_check, "enrich_sales", wrong)
    with pytest.raises(PySparkException, match="the cached report differs"):
        report_check.compare_cached_reports(spark, read_sales(spark, small_dir)).collect()


def test_percentiles_may_be_off_by_their_error(spark):
    profits = [float(i) for i in range(20_000)]
    sales = spark.createDataFrame([("R", None, *[None] * 11, p) for p in profits], SALES_SCHEMA)
    schema = "region string, country string, profit_percentiles array<double>"
    right = spark.createDataFrame([("R", None, [5000.0, 10_000.0, 15_000.0]), ("S", "c", [1.0, 2.0, 3.0])], schema)
    for values, fine in (([5004.0, 9997.0, 15_000.0], True), ([5000.0, 10_000.0, 15_005.0], False)):
        copy = spark.createDataFrame([("R", None, values), ("S", "c", [1.0, 2.0, 3.0])], schema)
        got = {r.region: r.profit_percentiles for r in report_check.align_percentiles(right, copy, sales).collect()}
        assert got == {"R": [5000.0, 10_000.0, 15_000.0] if fine else values, "S": [1.0, 2.0, 3.0]}
