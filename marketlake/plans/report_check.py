"""A guard for the cached path of the sales reports: every report is computed plain and from one stored copy of
the enriched sales, and both are compared row for row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.dates import must
from marketlake.plans.sales_reports import enrich_sales, report_suite, reused
from marketlake.plans.workspace import materialize
from marketlake.sources.tables import read_sales

TOLERANCE = 1e-9
#: Percentiles are values of about the right rank; each may be off by this share of the group.
RANK_ERROR = 1e-4


def count_differences(table: DataFrame, copy: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row: n_rows of `table`, and the rows of either without an equal one in the other (n_plain_only,
    n_cached_only). Repeated rows pair off one by one. A null equals a null, text must be the same, and numbers
    may differ by `tolerance`, absolute or relative. Lists of numbers count as their numbers.

    Among rows that agree in all else, numbers that follow one another without a wider gap share a group; rows are
    equal if their groups are."""
    lists = [f.name for f in table.schema if isinstance(f.dataType, T.ArrayType)]
    widths = {c: table.select(F.max(F.size(c))).first()[0] or 0 for c in lists}
    numbers = [f.name for f in table.schema if isinstance(f.dataType, T.DoubleType | T.FloatType)]
    both = table.select("*", F.lit(1).alias("_plain")).union(copy.select("*", F.lit(0)))
    for c in lists:
        both = both.select("*", *[F.get(c, F.lit(i)).alias(f"_{c}_{i}") for i in range(widths[c])]).withColumn(c, F.size(c))
        numbers += [f"_{c}_{i}" for i in range(widths[c])]
    keys = [c for c in both.columns if c not in numbers and c != "_plain"]
    for c in numbers:
        near = Window.partitionBy(*keys).orderBy(c)
        gap = F.col(c) - F.lag(c).over(near)
        far = F.coalesce(gap > F.greatest(F.lit(1.0), F.abs(c)) * tolerance, F.col(c).isNotNull())
        both = both.withColumn("_far", far.cast("int")).withColumn(f"_group_{c}", F.sum("_far").over(
            near.rowsBetween(Window.unboundedPreceding, 0)))
    rows = both.groupBy(*keys, *[F.col(f"_group_{c}") for c in numbers]).agg(
        F.sum("_plain").alias("n_plain"), F.sum(1 - F.col("_plain")).alias("n_cached"))
    return rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name) for name, n in (
        ("n_rows", F.col("n_plain")), ("n_plain_only", F.greatest(F.col("n_plain") - F.col("n_cached"), F.lit(0))),
        ("n_cached_only", F.greatest(F.col("n_cached") - F.col("n_plain"), F.lit(0))))])


def align_percentiles(report: DataFrame, copy: DataFrame, sales: DataFrame) -> DataFrame:
    """`copy` of the regional report with the percentiles of `report` wherever both are right: no more of the
    group's profits lie between two of them than the errors of both allow."""
    group = ["region", "country"]
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in group]
    other = copy.alias("a").join(report.select(*group, F.col("profit_percentiles").alias("_right")).alias("b"), same, "left").select(
        "a.*", "_right")
    apart = other.where(F.col("_right") != F.col("profit_percentiles")).select(*group, "_right", "profit_percentiles")
    between = F.transform(F.arrays_zip("_right", "profit_percentiles"), lambda p: (
        F.col("total_profit") > F.least(p["_right"], p["profit_percentiles"])) & (
        F.col("total_profit") <= F.greatest(p["_right"], p["profit_percentiles"])))
    counts = sales.select(*group, "total_profit").where("total_profit IS NOT NULL").alias("a").join(
        apart.alias("b"), same).select(
        "a.region", "a.country", F.posexplode(between).alias("place", "within")).groupBy(*group, "place").agg(
        (F.count_if("within") <= 2 * RANK_ERROR * F.count(F.lit(1))).alias("fine")).groupBy(*group).agg(F.min("fine").alias("_fine"))
    return other.alias("a").join(counts.alias("b"), same, "left").select("a.*", "_fine").withColumn(
        "profit_percentiles", F.when(F.col("_fine"), F.col("_right")).otherwise(F.col("profit_percentiles"))).select(*copy.columns)


def compare_cached_reports(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """One row per report: `count_differences` and `equal`. Reading it fails when a report differs."""
    # Stored before the cache exists; Spark would use it for these as well.
    plain = {name: materialize(spark, df, name) for name, df in report_suite(sales).items()}
    with reused(enrich_sales(sales)) as enriched:
        cached = {name: materialize(spark, df, name) for name, df in report_suite(sales, enriched).items()}
    cached["geo_analysis"] = align_percentiles(plain["geo_analysis"], cached["geo_analysis"], sales)
    checks = reduce(DataFrame.unionByName, [
        count_differences(plain[name], cached[name]).select(F.lit(name).alias("report"), "*") for name in plain])
    checks = materialize(spark, checks.withColumn("equal", F.col("n_plain_only") + F.col("n_cached_only") == 0), "report-check")
    return checks.where(must(F.col("equal"), F.concat(F.lit("the cached report differs: "), "report")))


def sales_report_cached_equivalence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_cached_reports(spark, read_sales(spark, data_dir))
