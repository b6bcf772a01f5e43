"""A random-forest model of monthly units sold per region and item type, trained from gold.

Features are the one-hot region and item-type indexes (last category dropped) followed by month
and year. The split into training and test rows hashes the seed with each row's key, so it does
not depend on partitioning. The fitted pipeline is saved with its parameters and metrics in a run
log, and scoring reloads it."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.numbering import number_within
from marketlake.operators.splits import hash_split
from marketlake.plans import medallion
from marketlake.plans.workspace import lake_dir, materialize
from marketlake.sources import lake
from marketlake.sources.tables import read_sales

KEY = ["region", "item_type", "order_year", "order_month"]
CATEGORIES = ["region", "item_type"]
LABEL = "total_units_sold"
NUM_TREES = 100
MAX_DEPTH = 5
SEED = 42
TEST_FRACTION = 0.2
FIT_PARTITIONS = 16
EXPERIMENT = "sales_units_forest"


def positive_gold(gold: DataFrame) -> DataFrame:
    return gold.where(F.col(LABEL) > 0)


def category_index(rows: DataFrame, columns=CATEGORIES) -> DataFrame:
    """(column, value, idx): values numbered from 0 by falling row count, ties by value, the same
    order MLlib's StringIndexer uses."""
    parts = [rows.groupBy(F.lit(c).alias("column"), F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("_n"))
             for c in columns]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    ranked = number_within(counts, ["column"], [F.col("_n").desc(), F.col("value").asc()], out="idx")
    return ranked.select("column", "value", F.col("idx").cast("int").alias("idx"))


def feature_stages(handle_invalid: str = "error"):
    indexer = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_idx" for c in CATEGORIES],
                            stringOrderType="frequencyDesc", handleInvalid=handle_invalid)
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES],
                            dropLast=True)
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES] + ["order_month", "order_year"],
                                outputCol="features")
    return [indexer, encoder, assembler]


def sales_features(rows: DataFrame) -> DataFrame:
    """Feature vector (as an array) and label for each positive gold row, indexes fitted on them."""
    rows = materialize(rows.sparkSession, rows, "feature-rows")  # read once to fit and once to transform
    model = Pipeline(stages=feature_stages()).fit(rows)
    out = model.transform(rows)
    return out.select(*KEY, vector_to_array("features").alias("features"), F.col(LABEL).cast("double").alias("label"))


def split(rows: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Seeded train and test sides. A region or item type that only test rows have gives its row with
    the largest hash to training, so that every category is known to the model."""
    sides = hash_split(rows, KEY, test_fraction, seed).withColumn("_place", F.xxhash64(F.lit(seed), *KEY))
    for category in CATEGORIES:
        whole = Window.partitionBy(category)
        alone = F.min("split").over(whole) == "test"
        sides = sides.withColumn("split", F.when(alone & (F.col("_place") == F.max("_place").over(whole)), "train").otherwise(
            F.col("split")))
    return sides.drop("_place")


def regression_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """RMSE and R squared in one pass: both come from sums of squares around the test mean."""
    err = F.col(prediction) - F.col(label)
    stats = predictions.agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"), F.var_pop(label).alias("variance"),
    )
    sst = F.col("variance") * F.col("n")
    return stats.select(
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("r2"),
    )


def fit(rows: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED) -> PipelineModel:
    """The feature stages and forest fitted on gold rows. Rows are dealt out by their key and sorted, so that the
    same rows give the same trees."""
    forest = RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, seed=seed, labelCol="label",
                                   featuresCol="features")
    ordered = rows.withColumn("label", F.col(LABEL).cast("double")).repartition(FIT_PARTITIONS, *KEY).sortWithinPartitions(*KEY)
    return Pipeline(stages=feature_stages() + [forest]).fit(ordered)


def train(rows: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED):
    """Fit the pipeline on the training side; returns (model, labelled split, metrics row frame).

    The split leaves every region and item type on the training side."""
    labelled = split(rows).withColumn("label", F.col(LABEL).cast("double")).persist()
    train_rows = labelled.where(F.col("split") == "train")
    test_rows = labelled.where(F.col("split") == "test")
    model = fit(train_rows, num_trees, max_depth, seed)
    scored = model.transform(test_rows)
    metrics = regression_metrics(scored)
    sizes = labelled.groupBy().agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
    )
    summary = sizes.join(metrics).select(
        "n_train", "n_test", "rmse", "r2", F.lit(num_trees).alias("num_trees"), F.lit(max_depth).alias("max_depth"))
    return model, labelled, summary


def known_labels(model: PipelineModel) -> dict[str, list[str]]:
    """The values of each category that the model has seen, by falling row count."""
    indexer = next(s for s in model.stages if s.__class__.__name__ == "StringIndexerModel")
    return {c: list(labels) for c, labels in zip(CATEGORIES, indexer.labelsArray)}


def _known_categories(model: PipelineModel):
    """A predicate that is true when every category value of a row was seen in training."""
    checks = [F.col(c).isin(labels) for c, labels in known_labels(model).items()]
    known = checks[0]
    for c in checks[1:]:
        known = known & c
    return F.coalesce(known, F.lit(False))


def log_run(spark: SparkSession, registry: str, experiment: str, run_id: str, params: dict, metrics: dict,
            model_path: str | None = None, data_path: str | None = None) -> None:
    """Append a run's parameters, metrics and paths to the run log, one row each. Values are kept as text."""
    rows = [(experiment, run_id, "param", k, str(v)) for k, v in params.items()]
    rows += [(experiment, run_id, "metric", k, None if v is None else repr(v)) for k, v in metrics.items()]
    rows += [(experiment, run_id, kind, key, path) for kind, key, path in (
        ("data", "gold_path", data_path), ("artifact", "model_path", model_path)) if path]
    log = spark.createDataFrame(rows, "experiment string, run_id string, kind string, key string, value string")
    log.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(f"{registry}/runs")


def save_run(spark: SparkSession, model: PipelineModel, summary_row, registry: str, data_path: str,
             experiment: str = EXPERIMENT) -> str:
    """Save the fitted pipeline and append its parameters, metrics and data path to the run log."""
    run_id = uuid.uuid4().hex[:12]
    model_path = f"{registry}/{experiment}/{run_id}/model"
    model.write().overwrite().save(model_path)
    params = {"num_trees": summary_row["num_trees"], "max_depth": summary_row["max_depth"], "seed": SEED}
    log_run(spark, registry, experiment, run_id, params, {k: summary_row[k] for k in ("rmse", "r2")}, model_path, data_path)
    return model_path


def latest_model_path(spark: SparkSession, registry: str, experiment: str = EXPERIMENT) -> str | None:
    try:
        runs = spark.read.parquet(f"{registry}/runs")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    paths = runs.where((F.col("experiment") == experiment) & (F.col("key") == "model_path"))
    latest = paths.orderBy(F.col("logged_at").desc(), F.col("run_id").desc()).select("value").limit(1).collect()
    return latest[0][0] if latest else None


def score(model: PipelineModel, rows: DataFrame, skip_unseen: bool = False) -> DataFrame:
    """Predicted units per row. A region or item type the model never saw fails the job unless
    `skip_unseen`, which drops such rows instead."""
    known = _known_categories(model)
    if skip_unseen:
        rows = rows.where(known)
    else:
        unseen = F.raise_error(F.concat(F.lit("category unseen in training: "),
                                        F.concat_ws(" / ", *[F.col(c) for c in CATEGORIES])))
        rows = rows.withColumn(CATEGORIES[0], F.when(known, F.col(CATEGORIES[0])).otherwise(unseen))
    return model.transform(rows).select(*KEY, F.col("prediction").cast("double").alias("prediction"))


# Entry points over a data directory -------------------------------------------------------------

def load_gold(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The gold table for `data_dir`, rebuilt from the current export."""
    root = lake_dir(spark, data_dir)
    medallion.refresh(spark, read_sales(spark, data_dir), root)
    return medallion.read_gold(spark, root), lake.current_path(spark, f"{root}/{medallion.GOLD}")


def current_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold rows of the current export, computed without writing any lake table."""
    return medallion.aggregate_gold(medallion.refine_silver(read_sales(spark, data_dir)))


def registry_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{lake_dir(spark, data_dir)}/models"


def category_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_index(positive_gold(current_gold(spark, data_dir)))


def sales_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_features(positive_gold(current_gold(spark, data_dir)))


def sales_model_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(positive_gold(current_gold(spark, data_dir))).select(*KEY, "split")


def sales_forecast_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    gold, gold_path = load_gold(spark, data_dir)
    model, labelled, summary = train(positive_gold(gold))
    row = summary.first()
    save_run(spark, model, row, registry_dir(spark, data_dir), gold_path)
    labelled.unpersist()
    return spark.createDataFrame([row], summary.schema)


def sales_model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every gold row of the current export with the saved model, trained first if there is none."""
    registry = registry_dir(spark, data_dir)
    if latest_model_path(spark, registry) is None:
        sales_forecast_training_job(spark, data_dir)
    gold = positive_gold(current_gold(spark, data_dir))
    return score(PipelineModel.load(latest_model_path(spark, registry)), gold)


# Reference SQL (DuckDB dialect) over `sales_records` ---------------------------------------------

_POSITIVE_GOLD_SQL = f"SELECT * FROM ({medallion.GOLD_AGGREGATE_SQL}) g WHERE total_units_sold > 0"

CATEGORY_INDEX_SQL = f"""
WITH pos AS ({_POSITIVE_GOLD_SQL})
SELECT 'region' AS "column", region AS value,
       CAST(row_number() OVER (ORDER BY count(*) DESC, region) - 1 AS INTEGER) AS idx
FROM pos GROUP BY region
UNION ALL
SELECT 'item_type', item_type, CAST(row_number() OVER (ORDER BY count(*) DESC, item_type) - 1 AS INTEGER)
FROM pos GROUP BY item_type
"""

SALES_FEATURES_SQL = f"""
WITH pos AS ({_POSITIVE_GOLD_SQL}),
ci AS ({CATEGORY_INDEX_SQL}),
n AS (SELECT count(*) FILTER (WHERE "column" = 'region') AS nr, count(*) FILTER (WHERE "column" = 'item_type') AS nt FROM ci)
SELECT p.region, p.item_type, p.order_year, p.order_month,
       list_concat(
         list_transform(range(n.nr - 1), lambda i: CASE WHEN i = r.idx THEN 1.0 ELSE 0.0 END),
         list_transform(range(n.nt - 1), lambda i: CASE WHEN i = t.idx THEN 1.0 ELSE 0.0 END),
         [CAST(p.order_month AS DOUBLE), CAST(p.order_year AS DOUBLE)]) AS features,
       CAST(p.total_units_sold AS DOUBLE) AS label
FROM pos p CROSS JOIN n
JOIN ci r ON r."column" = 'region' AND r.value = p.region
JOIN ci t ON t."column" = 'item_type' AND t.value = p.item_type
"""
