"""Reports on logged training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.sources.tables import read_table


def _latest(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row for each of `keys` with the value logged last; the greatest among equals."""
    return rows.groupBy(*keys).agg(F.max(F.struct("logged_at", value)).alias("_last")).select(
        *keys, F.col(f"_last.{value}").alias(value))


def _figures(log: DataFrame) -> DataFrame:
    return log.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.col("kind") == "metric"))


def recommender_metrics_history(log: DataFrame) -> DataFrame:
    """Validation metrics at each run's best epoch (greatest recall@10, the earliest on ties) and its
    test metrics. A resumed run logs epochs again; what was logged last counts."""
    figures = _figures(log).where((F.col("experiment") == "next_item") & F.col("key").isNotNull())
    validation = _latest(figures.where("stage = 'validation' AND epoch IS NOT NULL"), ["run_id", "key", "epoch"], "value")
    best = validation.where("key = 'recall@10'").groupBy("run_id").agg(
        F.max(F.struct("value", (-F.col("epoch")).alias("earlier"))).alias("_best")).select(
        "run_id", (-F.col("_best.earlier")).cast("int").alias("best_epoch"))
    at_best = validation.join(best, "run_id").where("epoch = best_epoch").select(
        "run_id", F.lit("validation").alias("stage"), F.col("key").alias("metric"), "value", "best_epoch")
    test = _latest(figures.where("stage = 'test'"), ["run_id", "key"], "value").join(best, "run_id", "left").select(
        "run_id", F.lit("test").alias("stage"), F.col("key").alias("metric"), "value", "best_epoch")
    return at_best.unionByName(test)


def forecast_run_comparison(log: DataFrame) -> DataFrame:
    """One row for each run of the sales model: parameters, data path, hold-out metrics, and its place by
    RMSE among the runs on the same data. Failed runs have nulls for what they never logged."""
    log = log.where("experiment = 'sales_forecast'")
    params = _latest(log.where("kind = 'param' AND text IS NOT NULL"), ["run_id", "key"], "text")
    metrics = _latest(_figures(log), ["run_id", "key"], "value")
    pick = lambda key, value: F.max(F.when(F.col("key") == key, F.col(value))).alias(key)
    whole = lambda c: F.when(F.col(c).rlike(r"^\s*[+-]?[0-9]+\s*$"), F.col(c).try_cast("int")).alias(c)
    runs = (
        log.select("run_id").distinct()
        .join(params.groupBy("run_id").agg(*[pick(k, "text") for k in ("num_trees", "max_depth", "data_path")]), "run_id", "left")
        .join(metrics.groupBy("run_id").agg(pick("rmse", "value"), pick("r2", "value")), "run_id", "left"))
    by_rmse = Window.partitionBy("data_path").orderBy(F.col("rmse").asc_nulls_last())
    return runs.select(
        "run_id", whole("num_trees"), whole("max_depth"), "data_path", "rmse", "r2",
        F.when(F.col("rmse").isNotNull(), F.rank().over(by_rmse)).cast("bigint").alias("place"))


def recommender_metrics_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommender_metrics_history(read_table(spark, data_dir, "run_log"))


def forecast_run_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run_comparison(read_table(spark, data_dir, "run_log"))


# Reference SQL (DuckDB dialect) over `run_log` ------------------------------------------------------

RECOMMENDER_METRICS_HISTORY_SQL = """
WITH figures AS (
  SELECT DISTINCT run_id, stage, key, epoch, value, logged_at FROM run_log
  WHERE experiment = 'next_item' AND kind = 'metric' AND key IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
v AS (
  SELECT run_id, key, epoch, value FROM figures WHERE stage = 'validation' AND epoch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, key, epoch ORDER BY logged_at DESC NULLS LAST, value DESC) = 1),
best AS (
  SELECT run_id, epoch AS best_epoch FROM v WHERE key = 'recall@10'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY value DESC, epoch) = 1),
t AS (
  SELECT run_id, key, value FROM figures WHERE stage = 'test'
  QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC NULLS LAST, value DESC) = 1)
SELECT run_id, 'validation' AS stage, key AS metric, value, best_epoch FROM v JOIN best USING (run_id) WHERE epoch = best_epoch
UNION ALL
SELECT run_id, 'test', key, value, best_epoch FROM t LEFT JOIN best USING (run_id)
"""

FORECAST_RUN_COMPARISON_SQL = r"""
WITH log AS (SELECT * FROM run_log WHERE experiment = 'sales_forecast'),
p AS (
  SELECT run_id, key, text FROM log WHERE kind = 'param' AND text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC NULLS LAST, text DESC) = 1),
m AS (
  SELECT run_id, key, value FROM log WHERE kind = 'metric' AND value IS NOT NULL AND NOT isnan(value)
  QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC NULLS LAST, value DESC) = 1),
runs AS (
  SELECT run_id,
    (SELECT try_cast(text AS INT) FROM p WHERE p.run_id = r.run_id AND key = 'num_trees' AND regexp_matches(text, '^\s*[+-]?[0-9]+\s*$')) AS num_trees,
    (SELECT try_cast(text AS INT) FROM p WHERE p.run_id = r.run_id AND key = 'max_depth' AND regexp_matches(text, '^\s*[+-]?[0-9]+\s*$')) AS max_depth,
    (SELECT text FROM p WHERE p.run_id = r.run_id AND key = 'data_path') AS data_path,
    (SELECT value FROM m WHERE m.run_id = r.run_id AND key = 'rmse') AS rmse,
    (SELECT value FROM m WHERE m.run_id = r.run_id AND key = 'r2') AS r2
  FROM (SELECT DISTINCT run_id FROM log) r)
SELECT a.*, CASE WHEN rmse IS NOT NULL THEN 1 + (
  SELECT count(*) FROM runs b WHERE b.rmse < a.rmse AND b.data_path IS NOT DISTINCT FROM a.data_path) END AS place
FROM runs a
"""
