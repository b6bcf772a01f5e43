"""Yearly tests of the sales model and its forecast of the next year."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlake.plans import sales_forecast, sales_model
from marketlake.plans.medallion import GOLD_COLUMNS


@pytest.fixture(scope="module")
def gold(spark, small_dir):
    from marketlake.plans.workspace import materialize

    return materialize(spark, sales_model.positive_gold(sales_model.current_gold(spark, small_dir)), "gold")


def _pairs(rows):
    units = {(r.region, r.item_type, r.order_year, r.order_month): r.total_units_sold for r in rows}
    return [(k, n, units.get((k[0], k[1], k[2] - 1, k[3]))) for k, n in units.items()]


def test_backtest_counts_and_naive_errors(spark, gold, tmp_path):
    rows = gold.collect()
    got = {r.order_year: r for r in sales_forecast.backtest(spark, gold, str(tmp_path)).collect()}
    years = sorted({r.order_year for r in rows})
    assert sorted(got) == years[1:]
    for year, r in got.items():
        paired = [(n, last) for k, n, last in _pairs(rows) if k[2] == year and last is not None]
        assert r.n_train == sum(x.order_year < year for x in rows) and r.n_test == sum(x.order_year == year for x in rows)
        assert r.n_paired == len(paired) and r.rmse > 0
        if paired:
            assert r.naive_rmse == pytest.approx(math.sqrt(sum((a - b) ** 2 for a, b in paired) / len(paired)))
        else:
            assert r.naive_rmse is None and r.paired_rmse is None
    log = spark.read.parquet(f"{tmp_path}/runs").where("key = 'rmse'")
    assert {float(r.value) for r in log.collect()} == {r.rmse for r in got.values()}


def test_no_later_year_takes_part_in_a_fit(spark, gold, tmp_path):
    years = [r[0] for r in gold.select("order_year").distinct().orderBy("order_year").collect()]
    early = gold.where(F.col("order_year") <= years[2])
    # The same first years, followed by a year that would change every fit that read it.
    changed = early.unionByName(early.where(F.col("order_year") == years[2]).withColumn("order_year", F.lit(years[3])).withColumn(
        "total_units_sold", F.col("total_units_sold") * 1000))
    one, two = ({r.order_year: tuple(r) for r in sales_forecast.backtest(spark, rows, f"{tmp_path}/{i}").collect()}
                for i, rows in enumerate((early, changed)))
    assert one == {y: two[y] for y in one} and len(two) == len(one) + 1


def test_year_forecast(spark, small_dir, gold):
    from marketlake.plans.sales_model import latest_model_path, registry_dir

    rows = gold.collect()
    first = sales_forecast.sales_year_forecast_job(spark, small_dir).collect()
    second = sales_forecast.sales_year_forecast_job(spark, small_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    year = max(r.order_year for r in rows) + 1
    want = {(r.region, r.item_type, year, m) for r in rows for m in range(1, 13)}
    assert {tuple(r)[:4] for r in first} == want and len(first) == len(want)
    units = {tuple(r[c] for c in sales_model.KEY): r.total_units_sold for r in rows}
    for r in first:
        assert min(units.values()) <= r.predicted_units <= max(units.values())
        assert r.last_year_units == units.get((r.region, r.item_type, year - 1, r.order_month))
    model = PipelineModel.load(latest_model_path(spark, registry_dir(spark, small_dir), sales_forecast.FORECAST))
    again = sales_forecast.year_forecast(model, gold)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))


def test_one_year_of_sales_has_nothing_to_test(spark, tmp_path):
    rows = spark.createDataFrame([("Asia", "Toys", 2015, 1, 5, 1.0, 1.0, 1.0)], ", ".join(
        f"{c} {'string' if c in ('region', 'item_type') else 'int' if c.startswith('order') else 'long' if 'units' in c else 'double'}"
        for c in GOLD_COLUMNS))
    assert sales_forecast.backtest(spark, rows, str(tmp_path)).count() == 0
