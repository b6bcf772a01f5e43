"""Forecasts of monthly units sold: the model tested on each year with only earlier years to learn from, and
applied to the year after the last one."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.sales_model import (
    CATEGORIES, KEY, LABEL, MAX_DEPTH, NUM_TREES, SEED, current_gold, fit, known_labels, log_run, positive_gold, registry_dir,
)
from marketlake.plans.workspace import lake_dir, materialize
from marketlake.sources import lake

BACKTEST, FORECAST = "sales_units_backtest", "sales_units_forecast"
FORECAST_TABLE = "forecast/sales_units"
_PARAMS = {"num_trees": NUM_TREES, "max_depth": MAX_DEPTH, "seed": SEED}


def predict_units(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """`rows` with `predicted_units`. A region or item type that the model has not seen counts as the rarest one
    that it has, the only one without a feature of its own."""
    known = rows.select("*", F.struct(*CATEGORIES).alias("_own"))
    for category, labels in known_labels(model).items():
        known = known.withColumn(category, F.when(F.col(category).isin(labels), F.col(category)).otherwise(F.lit(labels[-1])))
    return model.transform(known).select(
        *[F.col(f"_own.{c}").alias(c) if c in CATEGORIES else F.col(c) for c in rows.columns],
        F.col("prediction").alias("predicted_units"))


def with_last_year(rows: DataFrame, gold: DataFrame) -> DataFrame:
    """`rows` with `last_year_units`: the units of the same region, item type and month a year before, if any."""
    before = gold.select("region", "item_type", (F.col("order_year") + 1).alias("order_year"), "order_month",
                         F.col(LABEL).alias("last_year_units"))
    return rows.join(before, KEY, "left")


def backtest(spark: SparkSession, gold: DataFrame, registry: str) -> DataFrame:
    """For each year but the first, the errors of a model that was fitted on all earlier years, and of repeating last
    year's figure where there is one. Each year's parameters and errors are logged.

    There is one fit per year. `gold` holds the positive gold rows."""
    years = [r[0] for r in gold.select("order_year").distinct().orderBy("order_year").collect()]
    if len(years) < 2:
        return spark.createDataFrame([], "order_year int, n_train long, n_test long, rmse double, n_paired long, "
                                         "paired_rmse double, naive_rmse double")
    scored = [predict_units(fit(gold.where(F.col("order_year") < y)), gold.where(F.col("order_year") == y)) for y in years[1:]]
    predictions = with_last_year(reduce(DataFrame.unionByName, scored), gold)
    paired = F.col("last_year_units").isNotNull()
    miss, naive = F.pow(F.col("predicted_units") - F.col(LABEL), 2), F.pow(F.col("last_year_units") - F.col(LABEL), 2)
    errors = predictions.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(miss)).alias("rmse"), F.count(F.when(paired, 1)).alias("n_paired"),
        F.sqrt(F.avg(F.when(paired, miss))).alias("paired_rmse"), F.sqrt(F.avg(naive)).alias("naive_rmse"))
    sizes = gold.groupBy("order_year").agg(F.count(F.lit(1)).alias("n")).collect()
    n_train = {y: sum(r["n"] for r in sizes if r["order_year"] < y) for y in years}
    rows = [(r["order_year"], n_train[r["order_year"]], *r[1:]) for r in errors.collect()]  # one per year
    for year, n, *figures in rows:
        metrics = dict(zip(errors.columns[1:], figures))
        log_run(spark, registry, BACKTEST, uuid.uuid4().hex[:12], {**_PARAMS, "test_year": year, "n_train": n}, metrics)
    return spark.createDataFrame(rows, "order_year int, n_train long, n_test long, rmse double, n_paired long, "
                                       "paired_rmse double, naive_rmse double")


def year_forecast(model: PipelineModel, gold: DataFrame) -> DataFrame:
    """Units per region and item type in `gold` for each month of the year after its last one."""
    year = gold.agg(F.max("order_year")).first()[0]
    months = gold.select(*CATEGORIES).distinct().select(
        *CATEGORIES, F.lit(year).cast("int").alias("_last"), F.explode(F.sequence(F.lit(1), F.lit(12))).alias("order_month")
    ).select(*CATEGORIES, (F.col("_last") + 1).alias("order_year"), "order_month")
    return with_last_year(predict_units(model, months), gold).select(*KEY, "predicted_units", "last_year_units")


# Entry points over a data directory ---------------------------------------------------------------

def sales_forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(spark, materialize(spark, positive_gold(current_gold(spark, data_dir)), "gold"), registry_dir(spark, data_dir))


def sales_year_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all positive gold rows, save it, and write the forecast as a table."""
    gold = materialize(spark, positive_gold(current_gold(spark, data_dir)), "gold")
    run_id, registry = uuid.uuid4().hex[:12], registry_dir(spark, data_dir)
    path = f"{registry}/{FORECAST}/{run_id}/model"
    fit(gold).write().save(path)
    log_run(spark, registry, FORECAST, run_id, _PARAMS, {}, path)
    table = f"{lake_dir(spark, data_dir)}/{FORECAST_TABLE}"
    return spark.read.parquet(lake.overwrite_table(year_forecast(PipelineModel.load(path), gold), table))
