"""The sales reports as CSV folders for use outside Spark, with a check that they read back unchanged."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.plans.sales_reports import report_suite, staged_enrichment
from marketlake.plans.workspace import lake_dir, materialize
from marketlake.sources.tables import read_csv, read_sales, write_csv


def compare_copy(table: DataFrame, copy: DataFrame) -> DataFrame:
    """One row about `copy`: n_rows, n_null and n_empty (null and empty cells outside lists), and
    n_changed, the rows of either table without an equal row in the other. Repeated rows pair off one
    by one, and a null equals a null."""
    cells = [f for f in copy.schema if not isinstance(f.dataType, T.ArrayType)]
    texts = [f for f in cells if isinstance(f.dataType, T.StringType)]
    nulls = reduce(add, [F.col(f.name).isNull().cast("int") for f in cells], F.lit(0))
    empty = reduce(add, [F.coalesce(F.col(f.name) == "", F.lit(False)).cast("int") for f in texts], F.lit(0))
    both = table.select("*", F.lit(0).alias("_copied")).union(copy.select("*", F.lit(1)))
    rows = both.groupBy(*table.columns).agg(F.sum("_copied").alias("_copied"), F.count("*").alias("_n"))
    sums = {"n_rows": F.col("_copied"), "n_null": nulls * F.col("_copied"), "n_empty": empty * F.col("_copied"),
            "n_changed": F.abs(F.col("_n") - 2 * F.col("_copied"))}
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in sums.items()])


def export_reports(spark: SparkSession, reports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report to `folder`/<name> and return `compare_copy` of what reads back, by `report`."""
    checks = []
    for name, report in reports.items():
        # Computed once: sums of floating-point numbers may differ in the last digit between runs.
        report = materialize(spark, report, name)
        write_csv(report, f"{folder}/{name}")
        checks.append(compare_copy(report, read_csv(spark, f"{folder}/{name}", report.schema)).select(
            F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, checks)


def sales_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven sales reports as CSV folders under the lake's `exports`, and the check of each."""
    sales = read_sales(spark, data_dir)
    reports = report_suite(sales, staged_enrichment(spark, sales))
    return export_reports(spark, reports, f"{lake_dir(spark, data_dir)}/exports")
