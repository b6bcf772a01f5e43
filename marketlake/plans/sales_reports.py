"""The sales reports: one enrichment of the export and the reports that read it.

`enrich_sales` parses both dates under the strict month/day/year rule and derives the date parts,
processing days, margin and unit profit as one projection. Every report is an aggregate over it;
Catalyst prunes what a report does not use, so a report that needs no dates never parses them.
All expressions are built-in, so each report runs as whole-stage generated code with partial
(map-side) aggregation before its single shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import MDY_PATTERN, must, parse_mdy
from marketlake.functions.money import safe_ratio
from marketlake.operators.quantiles import interpolated_quantiles
from marketlake.operators.topk import competition_top_k
from marketlake.plans.workspace import materialize
from marketlake.sources.tables import read_sales

DEFAULT_YEARS = (2014, 2015, 2016)

ENRICHED_COLUMNS = [
    "region", "country", "item_type", "sales_channel", "order_id", "order_date", "ship_date",
    "units_sold", "unit_price", "unit_cost", "total_revenue", "total_profit", "order_year",
    "order_quarter", "order_month", "processing_days", "profit_margin", "unit_profit",
]


def enrich_sales(sales: DataFrame, strict: bool = False) -> DataFrame:
    """One row per export line with typed dates and the derived measures.

    Lenient mode turns unparseable or missing dates into nulls; strict mode fails the job on the
    first such line instead."""
    order_date = parse_mdy("order_date")
    ship_date = parse_mdy("ship_date")
    if strict:
        for date, name in ((order_date, "order_date"), (ship_date, "ship_date")):
            sales = sales.where(must(date.isNotNull(), F.concat(
                F.lit(f"invalid {name}: "), F.coalesce(F.concat(F.lit("'"), F.col(name), F.lit("'")), F.lit("null")))))
    typed = sales.select(
        "region", "country", "item_type", "sales_channel", "order_id",
        order_date.alias("order_date"), ship_date.alias("ship_date"),
        "units_sold", "unit_price", "unit_cost", "total_revenue", "total_profit",
    )
    return typed.select(
        *typed.columns,
        F.year("order_date").alias("order_year"),
        F.quarter("order_date").alias("order_quarter"),
        F.month("order_date").alias("order_month"),
        F.datediff("ship_date", "order_date").alias("processing_days"),
        safe_ratio("total_profit", "total_revenue").alias("profit_margin"),
        (F.col("unit_price") - F.col("unit_cost")).alias("unit_profit"),
    )


def sales_trends(enriched: DataFrame) -> DataFrame:
    keys = ["order_year", "order_quarter", "order_month"]
    return enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("units_sold").alias("total_units"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_profit").alias("total_profit"),
        F.avg("profit_margin").alias("avg_margin"),
        F.avg("processing_days").alias("avg_processing_days"),
    ).orderBy(*keys)


def geo_analysis(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region and country, with approximate profit quartiles from a bounded-memory sketch."""
    quartiles = F.percentile_approx("total_profit", [0.25, 0.5, 0.75], accuracy)
    empty = F.array(*[F.lit(None).cast("double")] * 3)
    return enriched.groupBy("region", "country").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_profit").alias("total_profit"),
        F.avg("profit_margin").alias("avg_margin"),
        F.when(F.count("total_profit") > 0, quartiles).otherwise(empty).alias("profit_percentiles"),
    ).orderBy(F.col("region").asc(), F.col("total_profit").desc())


def product_analysis(enriched: DataFrame) -> DataFrame:
    keys = ["item_type", "sales_channel"]
    return enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("units_sold").alias("total_units"),
        F.avg("unit_price").alias("avg_price"),
        F.avg("unit_cost").alias("avg_cost"),
        F.avg("unit_profit").alias("avg_unit_profit"),
        F.sum("total_profit").alias("total_profit"),
    ).orderBy(*keys)


def _pearson(x: str, y: str):
    """Pearson correlation over rows where both are present; null (not an error) when fewer than
    two rows qualify or either column is constant there."""
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    # least and greatest skip nulls and order NaN last, so only real numbers are clamped.
    return F.when(r.isNotNull() & ~F.isnan(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def sales_correlations(enriched: DataFrame) -> DataFrame:
    return enriched.agg(
        _pearson("units_sold", "total_profit").alias("units_profit_corr"),
        _pearson("unit_price", "total_revenue").alias("price_revenue_corr"),
        _pearson("processing_days", "profit_margin").alias("days_margin_corr"),
    )


def seasonality(enriched: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Monthly profit and line count for the given years, all years in one pass."""
    return (
        enriched.where(F.col("order_year").isin(list(years)))
        .groupBy("order_year", "order_month")
        .agg(F.sum("total_profit").alias("monthly_profit"), F.count(F.lit(1)).alias("order_count"))
        .orderBy("order_year", "order_month")
    )


def product_by_region(sales: DataFrame) -> DataFrame:
    return sales.groupBy("region", "item_type").agg(
        F.sum("total_profit").alias("total_profit"), F.count(F.lit(1)).alias("order_count")
    )


def top_products_by_region(sales: DataFrame, k: int = 3) -> DataFrame:
    """Item types ranked by total profit within each region; ties share a rank. The window runs
    over the per-(region, item type) aggregate, never over the raw lines."""
    ranked = competition_top_k(product_by_region(sales), ["region"], "total_profit", k)
    return ranked.select("region", "item_type", "total_profit", "rank")


def shipping_efficiency(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("region").agg(
        F.avg("processing_days").alias("avg_processing_days"),
        F.stddev_samp("processing_days").alias("stddev_processing_days"),
        F.count(F.lit(1)).alias("order_count"),
    ).orderBy("region")


def profit_distribution(sales: DataFrame, value: str = "total_profit", group: str = "region") -> DataFrame:
    """Box-plot statistics per group: interpolated quartiles, whiskers at the furthest values
    within 1.5 IQR of the quartiles, and the number of values beyond them.

    Quartiles come from the balanced exact-quantile operator; whiskers and outliers are one more
    aggregate against the per-group fences."""
    vals = sales.where(F.col(value).isNotNull()).select(group, F.col(value).alias("_v"))
    q = interpolated_quantiles(vals, [group], "_v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = q.select(
        F.col(group).alias("_fg"), "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    joined = vals.join(fences, vals[group].eqNullSafe(fences["_fg"]))
    return joined.groupBy(group, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"),
        F.count(F.when((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")), F.lit(1))).alias("n_outliers"),
    ).select(group, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def date_validation(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Export lines whose order or ship date is missing or not a valid month/day/year date.

    In strict mode the returned plan fails when it produces any row."""
    bad_order = parse_mdy("order_date").isNull()
    bad_ship = parse_mdy("ship_date").isNull()
    bad = sales.where(bad_order | bad_ship).select(
        "order_id",
        F.when(bad_order, F.lit("order_date")).otherwise(F.lit("ship_date")).alias("bad_column"),
        F.when(bad_order, F.col("order_date")).otherwise(F.col("ship_date")).alias("value"),
    )
    if strict:
        bad = bad.where(must(F.col("bad_column").isNull(), F.concat(
            F.lit("invalid date in order "), F.coalesce(F.col("order_id").cast("string"), F.lit("null")))))
    return bad


@contextmanager
def reused(enriched: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Materialise the enriched rows once for several reports and release them afterwards.
    Only the report columns are kept, so the cache holds no unused text."""
    cached = enriched.select(*ENRICHED_COLUMNS).persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()


def staged_enrichment(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """The enriched rows, written to shared storage once so that several reports can read them."""
    return materialize(spark, enrich_sales(sales), "enriched-sales")


def report_suite(sales: DataFrame, enriched: DataFrame | None = None,
                 years: Sequence[int] = DEFAULT_YEARS, k: int = 3) -> dict[str, DataFrame]:
    """The seven sales reports over one enrichment."""
    enriched = enrich_sales(sales) if enriched is None else enriched
    return {
        "sales_trends": sales_trends(enriched),
        "geo_analysis": geo_analysis(enriched),
        "product_analysis": product_analysis(enriched),
        "sales_correlations": sales_correlations(enriched),
        "seasonality": seasonality(enriched, years),
        "top_products_by_region": top_products_by_region(enriched, k),
        "shipping_efficiency": shipping_efficiency(enriched),
    }


def report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as one frame of (report, row) with each row as JSON text."""
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Entry points over a data directory -------------------------------------------------------------

def sales_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_sales(read_sales(spark, data_dir))


def sales_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_trends(sales_enriched_job(spark, data_dir))


def geo_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_analysis(sales_enriched_job(spark, data_dir))


def product_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_analysis(sales_enriched_job(spark, data_dir))


def sales_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_correlations(sales_enriched_job(spark, data_dir))


def seasonality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality(sales_enriched_job(spark, data_dir))


def product_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_by_region(read_sales(spark, data_dir))


def top_products_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_region(read_sales(spark, data_dir))


def shipping_efficiency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipping_efficiency(sales_enriched_job(spark, data_dir))


def profit_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_distribution(read_sales(spark, data_dir))


def date_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_validation(read_sales(spark, data_dir))


def sales_report_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_sales(spark, data_dir)
    return report_rows(report_suite(sales, staged_enrichment(spark, sales)))


# Reference SQL (DuckDB dialect) over the raw table `sales_records` ------------------------------

_MDY_SQL = MDY_PATTERN.strip("^$")

SALES_ENRICHED_SQL = f"""
SELECT region, country, item_type, sales_channel, order_id,
       od AS order_date, sd AS ship_date, units_sold, unit_price, unit_cost, total_revenue, total_profit,
       CAST(year(od) AS INTEGER) AS order_year, CAST(quarter(od) AS INTEGER) AS order_quarter,
       CAST(month(od) AS INTEGER) AS order_month, CAST(date_diff('day', od, sd) AS INTEGER) AS processing_days,
       CASE WHEN total_revenue <> 0 THEN total_profit / total_revenue END AS profit_margin,
       unit_price - unit_cost AS unit_profit
FROM (
  SELECT s.*,
         CASE WHEN regexp_full_match(s.order_date, '{_MDY_SQL}')
              THEN CAST(try_strptime(s.order_date, '%m/%d/%Y') AS DATE) END AS od,
         CASE WHEN regexp_full_match(s.ship_date, '{_MDY_SQL}')
              THEN CAST(try_strptime(s.ship_date, '%m/%d/%Y') AS DATE) END AS sd
  FROM sales_records s
) t
"""

SALES_TRENDS_SQL = f"""
WITH e AS ({SALES_ENRICHED_SQL})
SELECT order_year, order_quarter, order_month, count(*) AS order_count,
       CAST(sum(units_sold) AS BIGINT) AS total_units, sum(total_revenue) AS total_revenue,
       sum(total_profit) AS total_profit, avg(profit_margin) AS avg_margin,
       avg(processing_days) AS avg_processing_days
FROM e GROUP BY ALL ORDER BY order_year, order_quarter, order_month
"""

GEO_ANALYSIS_SQL = f"""
WITH e AS ({SALES_ENRICHED_SQL}),
ranked AS (
  SELECT region, country, total_profit,
         row_number() OVER (PARTITION BY region, country ORDER BY total_profit) AS r,
         count(total_profit) OVER (PARTITION BY region, country) AS n
  FROM e WHERE total_profit IS NOT NULL
),
q AS (
  SELECT region, country,
         [max(total_profit) FILTER (WHERE r = greatest(ceil(0.25 * n), 1)),
          max(total_profit) FILTER (WHERE r = greatest(ceil(0.5 * n), 1)),
          max(total_profit) FILTER (WHERE r = greatest(ceil(0.75 * n), 1))] AS profit_percentiles
  FROM ranked GROUP BY region, country
)
SELECT e.region, e.country, count(*) AS order_count, sum(total_revenue) AS total_revenue,
       sum(e.total_profit) AS total_profit, avg(profit_margin) AS avg_margin,
       coalesce(any_value(q.profit_percentiles), [NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE]) AS profit_percentiles
FROM e LEFT JOIN q ON e.region IS NOT DISTINCT FROM q.region AND e.country IS NOT DISTINCT FROM q.country
GROUP BY e.region, e.country
"""

PRODUCT_ANALYSIS_SQL = """
SELECT item_type, sales_channel, count(*) AS order_count, CAST(sum(units_sold) AS BIGINT) AS total_units,
       avg(unit_price) AS avg_price, avg(unit_cost) AS avg_cost, avg(unit_price - unit_cost) AS avg_unit_profit,
       sum(total_profit) AS total_profit
FROM sales_records GROUP BY ALL ORDER BY item_type, sales_channel
"""

SALES_CORRELATIONS_SQL = f"""
WITH e AS ({SALES_ENRICHED_SQL})
SELECT CASE WHEN regr_sxx(total_profit, units_sold) * regr_syy(total_profit, units_sold) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(total_profit, units_sold)
                 / sqrt(regr_sxx(total_profit, units_sold) * regr_syy(total_profit, units_sold)))) END AS units_profit_corr,
       CASE WHEN regr_sxx(total_revenue, unit_price) * regr_syy(total_revenue, unit_price) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(total_revenue, unit_price)
                 / sqrt(regr_sxx(total_revenue, unit_price) * regr_syy(total_revenue, unit_price)))) END AS price_revenue_corr,
       CASE WHEN regr_sxx(profit_margin, processing_days) * regr_syy(profit_margin, processing_days) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(profit_margin, processing_days)
                 / sqrt(regr_sxx(profit_margin, processing_days) * regr_syy(profit_margin, processing_days)))) END AS days_margin_corr
FROM e
"""

SEASONALITY_SQL = f"""
WITH e AS ({SALES_ENRICHED_SQL})
SELECT order_year, order_month, sum(total_profit) AS monthly_profit, count(*) AS order_count
FROM e WHERE order_year IN (2014, 2015, 2016) GROUP BY ALL ORDER BY order_year, order_month
"""

PRODUCT_BY_REGION_SQL = """
SELECT region, item_type, sum(total_profit) AS total_profit, count(*) AS order_count
FROM sales_records GROUP BY ALL
"""

TOP_PRODUCTS_BY_REGION_SQL = f"""
SELECT region, item_type, total_profit, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY region ORDER BY total_profit DESC NULLS LAST) AS rank
  FROM ({PRODUCT_BY_REGION_SQL}) p
) r WHERE rank <= 3
"""

SHIPPING_EFFICIENCY_SQL = f"""
WITH e AS ({SALES_ENRICHED_SQL})
SELECT region, avg(processing_days) AS avg_processing_days,
       stddev_samp(processing_days) AS stddev_processing_days, count(*) AS order_count
FROM e GROUP BY region ORDER BY region
"""

PROFIT_DISTRIBUTION_SQL = """
WITH v AS (SELECT region, total_profit AS x FROM sales_records WHERE total_profit IS NOT NULL),
q AS (
  SELECT region, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY region
)
SELECT q.region, q.n, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v ON q.region IS NOT DISTINCT FROM v.region
GROUP BY q.region, q.n, q.q1, q.median, q.q3
"""

DATE_VALIDATION_SQL = f"""
WITH p AS (
  SELECT order_id, order_date, ship_date,
         CASE WHEN regexp_full_match(order_date, '{_MDY_SQL}') THEN try_strptime(order_date, '%m/%d/%Y') END AS od,
         CASE WHEN regexp_full_match(ship_date, '{_MDY_SQL}') THEN try_strptime(ship_date, '%m/%d/%Y') END AS sd
  FROM sales_records
)
SELECT order_id, CASE WHEN od IS NULL THEN 'order_date' ELSE 'ship_date' END AS bad_column,
       CASE WHEN od IS NULL THEN order_date ELSE ship_date END AS value
FROM p WHERE od IS NULL OR sd IS NULL
"""
