"""Bronze, silver and gold layers of the sales lake.

bronze  the export as landed, with normalised column names.
silver  valid lines only, one per order id, with typed dates and date parts.
gold    monthly totals per region and item type, partitioned by region and order year.

Each layer reads the previous layer as written and replaces its own table atomically, so a failed
later layer leaves the earlier ones intact and a rerun produces the same tables. Lines that silver
drops go to a quarantine table with the first rule they fail.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.dates import MDY_PATTERN, parse_mdy
from marketlake.functions.money import revenue_matches
from marketlake.plans.workspace import lake_dir, materialize
from marketlake.sources import lake
from marketlake.sources.tables import SALES_SCHEMA, normalize_columns, read_sales

BRONZE = "bronze/sales"
SILVER = "silver/sales"
GOLD = "gold/sales_monthly"
REJECTS = "quarantine/sales_rejects"
GOLD_PARTITIONS = ["region", "order_year"]
RETENTION_HOURS = 168

SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]
SILVER_COLUMNS = [
    "region", "country", "item_type", "sales_channel", "order_priority", "order_date", "order_id",
    "ship_date", "units_sold", "unit_price", "unit_cost", "total_revenue", "total_cost",
    "total_profit", "order_year", "order_month", "order_day",
]
GOLD_COLUMNS = [
    "region", "item_type", "order_year", "order_month", "total_units_sold", "total_revenue",
    "total_cost", "total_profit",
]
GOLD_SCHEMA = T.StructType([
    T.StructField("item_type", T.StringType()),
    T.StructField("order_month", T.IntegerType()),
    T.StructField("total_units_sold", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("total_cost", T.DoubleType()),
    T.StructField("total_profit", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("order_year", T.IntegerType()),
])
_DATES = ["order_date", "ship_date"]
# Silver rows are ordered by these typed columns, left to right, to choose one line per order.
_DEDUPE_ORDER = [c for c in SILVER_COLUMNS if c not in ("order_id", "order_year", "order_month", "order_day")]


def _any_missing(df: DataFrame) -> Column:
    checks = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType | T.FloatType):
            checks.append(c.isNull() | F.isnan(c))
        else:
            checks.append(c.isNull())
    return reduce(lambda a, b: a | b, checks)


def reject_reason(bronze: DataFrame) -> Column:
    """The first rule a line fails, or null for a valid line: missing, bad_date, revenue_mismatch."""
    bad_date = parse_mdy("order_date").isNull() | parse_mdy("ship_date").isNull()
    return (
        F.when(_any_missing(bronze), F.lit("missing"))
        .when(bad_date, F.lit("bad_date"))
        .when(~revenue_matches(), F.lit("revenue_mismatch"))
    )


def _typed(valid: DataFrame) -> DataFrame:
    return valid.withColumn("order_date", parse_mdy("order_date")).withColumn("ship_date", parse_mdy("ship_date"))


def _with_parts(df: DataFrame) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c in SILVER_COLUMNS],
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        F.dayofmonth("order_date").alias("order_day"),
    ).select(*SILVER_COLUMNS)


def typed_silver(valid: DataFrame, *kept: str) -> DataFrame:
    """Valid lines as silver rows, with the columns `kept` of the lines behind them."""
    dates = [parse_mdy("order_date").alias("order_date"), parse_mdy("ship_date").alias("ship_date")]
    rows = valid.select(*kept, *[c for c in SALES_COLUMNS if c not in ("order_date", "ship_date")], *dates)
    parts = {"order_year": F.year("order_date"), "order_month": F.month("order_date"), "order_day": F.dayofmonth("order_date")}
    return rows.withColumns(parts).select(*SILVER_COLUMNS, *kept)


def _valid_lines(bronze: DataFrame) -> DataFrame:
    return bronze.where(reject_reason(bronze).isNull())


def _kept_per_order(valid: DataFrame) -> DataFrame:
    """Per order id, the line to keep, and the number of its `lines`: smallest typed row, then smallest raw
    text for lines that type to the same row. Only dates are typed, so no other value is needed twice."""
    typed = _typed(valid.select(*[F.col(c).alias(f"raw_{c}") for c in _DATES], *SALES_COLUMNS))
    return typed.groupBy("order_id").agg(
        F.min(F.struct(*_DEDUPE_ORDER, *[f"raw_{c}" for c in _DATES])).alias("kept"), F.count(F.lit(1)).alias("lines"))


def kept_lines(bronze: DataFrame) -> DataFrame:
    """(order_id, kept, lines): the line silver keeps for each order id, typed and with its dates as landed, and
    the number of valid lines."""
    return _kept_per_order(_valid_lines(bronze))


def refine_silver(bronze: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Valid lines, validated before deduplication, one per order id, typed and with date parts.
    `kept` may pass in `kept_lines(bronze)` when it was already computed."""
    kept = kept_lines(bronze) if kept is None else kept
    rows = kept.select("order_id", *[F.col(f"kept.{c}").alias(c) for c in _DEDUPE_ORDER])
    return _with_parts(rows)


def sales_rejects(bronze: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Every line silver drops, with the first rule it fails; lines kept in silver are absent.

    Duplicates are found without a window: the valid lines of orders that have several are counted per
    distinct text, and each order's kept text gives up one of its copies. Copy-heavy orders are combined map-side.
    `kept` may pass in `kept_lines(bronze)` when it was already computed."""
    reason = reject_reason(bronze)
    invalid = bronze.where(reason.isNotNull()).select(*SALES_COLUMNS, reason.alias("reason"))
    kept = (kept_lines(bronze) if kept is None else kept).where("lines > 1").select(
        "order_id", *[F.col(f"kept.raw_{c}" if c in _DATES else f"kept.{c}").alias(f"k_{c}") for c in SALES_COLUMNS if c != "order_id"]
    )
    # Written, its size is known. If few orders have several lines, the others aren't shuffled.
    kept = materialize(bronze.sparkSession, kept, "repeated-orders")
    valid = _valid_lines(bronze).join(kept.select("order_id"), "order_id", "left_semi")
    counted = valid.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"k_{c}") for c in SALES_COLUMNS if c != "order_id"])
    extra = counted.join(kept, "order_id").select(
        *SALES_COLUMNS, (F.col("_copies") - F.when(same, 1).otherwise(0)).alias("_extra")
    ).where(F.col("_extra") > 0)
    duplicates = extra.select(
        *SALES_COLUMNS, F.explode(F.array_repeat(F.lit("duplicate"), F.col("_extra").cast("int"))).alias("reason")
    )
    return invalid.unionByName(duplicates)


def aggregate_gold(silver: DataFrame) -> DataFrame:
    """Monthly totals per region and item type, values compared exactly as stored."""
    return silver.groupBy("region", "item_type", "order_year", "order_month").agg(
        F.sum("units_sold").cast("bigint").alias("total_units_sold"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("total_profit").alias("total_profit"),
    ).select(*GOLD_COLUMNS)


def order_duplicates(sales: DataFrame) -> DataFrame:
    """Order ids on two or more export lines, with the number of distinct versions among them.

    Lines are first collapsed per (order id, full text), so the count of versions is a count of
    groups rather than a distinct aggregate over raw rows."""
    versions = sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_order = versions.groupBy("order_id").agg(
        F.sum("_n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_order.where(F.col("n_lines") >= 2).select(
        "order_id", "n_lines", "n_versions", (F.col("n_versions") > 1).alias("conflicting")
    )


def reconcile_gold(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Silver and gold totals per region and year, and whether they agree."""
    s = silver.groupBy("region", "order_year").agg(
        F.sum("units_sold").cast("bigint").alias("silver_units"),
        F.sum("total_revenue").alias("silver_revenue"),
    )
    g = gold.groupBy("region", "order_year").agg(
        F.sum("total_units_sold").cast("bigint").alias("gold_units"),
        F.sum("total_revenue").alias("gold_revenue"),
    ).withColumnRenamed("region", "g_region").withColumnRenamed("order_year", "g_year")
    j = s.join(g, s["region"].eqNullSafe(g["g_region"]) & s["order_year"].eqNullSafe(g["g_year"]), "full_outer")
    matches = (F.col("silver_units") == F.col("gold_units")) & (
        F.abs(F.col("silver_revenue") - F.col("gold_revenue")) < 0.01
    )
    return j.select(
        F.coalesce("region", "g_region").alias("region"),
        F.coalesce("order_year", "g_year").alias("order_year"),
        "silver_units", "gold_units", "silver_revenue", "gold_revenue",
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


# Table builds -------------------------------------------------------------------------------------

def ingest_bronze(spark: SparkSession, sales: DataFrame, lake_root: str, fmt: str = "parquet") -> str:
    """Land the export unchanged, with normalised names, replacing the bronze table."""
    return lake.overwrite_table(normalize_columns(sales), f"{lake_root}/{BRONZE}", fmt=fmt)


def read_bronze(spark: SparkSession, lake_root: str, fmt: str = "parquet") -> DataFrame:
    return lake.read_lake_table(spark, f"{lake_root}/{BRONZE}", fmt=fmt)


def build_silver(spark: SparkSession, lake_root: str, fmt: str = "parquet",
                 target_file_bytes: int = 128 * 1024 * 1024) -> str:
    """Refine bronze into silver, quarantine the dropped lines, then compact silver.

    The line kept per order is chosen once and staged, so silver and the quarantine share one
    shuffle of bronze by order id."""
    bronze = read_bronze(spark, lake_root, fmt)
    kept = materialize(spark, kept_lines(bronze), "silver_kept")
    lake.overwrite_table(refine_silver(bronze, kept), f"{lake_root}/{SILVER}", fmt=fmt)
    lake.overwrite_table(sales_rejects(bronze, kept), f"{lake_root}/{REJECTS}", fmt=fmt)
    return lake.compact_table(spark, f"{lake_root}/{SILVER}", target_bytes=target_file_bytes, fmt=fmt)


def read_silver(spark: SparkSession, lake_root: str, fmt: str = "parquet") -> DataFrame:
    return lake.read_lake_table(spark, f"{lake_root}/{SILVER}", fmt=fmt).select(*SILVER_COLUMNS)


def build_gold(spark: SparkSession, lake_root: str, fmt: str = "parquet",
               retention_hours: float = RETENTION_HOURS, own_versions: lake.OwnVersions | None = None) -> DataFrame:
    """Aggregate silver into gold partitioned by region and year, compact it, and return the
    retention plan: old gold versions that may now be removed (a dry run).

    A process that refreshes gold time and again passes the same `own_versions` each time. Those of its
    versions that were replaced more than `retention_hours` ago are then removed."""
    gold = aggregate_gold(read_silver(spark, lake_root, fmt))
    table = f"{lake_root}/{GOLD}"
    written = lake.overwrite_table(gold.repartition(*GOLD_PARTITIONS), table, partition_by=GOLD_PARTITIONS, fmt=fmt)
    compacted = lake.compact_table(spark, table, partition_by=GOLD_PARTITIONS, fmt=fmt, schema=GOLD_SCHEMA)
    if own_versions is not None:
        own_versions.add(table, written)
        own_versions.add(table, compacted)
        own_versions.remove_outdated(table, retention_hours)
    return lake.vacuum_plan(spark, table, retention_hours=retention_hours, fmt=fmt)


def read_gold(spark: SparkSession, lake_root: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "delta":
        return lake.read_lake_table(spark, f"{lake_root}/{GOLD}", fmt=fmt).select(*GOLD_COLUMNS)
    path = lake.current_path(spark, f"{lake_root}/{GOLD}")
    # A partition folder can't tell empty text from null; silver holds no null region.
    gold = spark.read.schema(GOLD_SCHEMA).parquet(path).select(*GOLD_COLUMNS)
    return gold.withColumn("region", F.coalesce("region", F.lit("")))


def refresh(spark: SparkSession, sales: DataFrame, lake_root: str, fmt: str = "parquet",
            own_versions: lake.OwnVersions | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold in order and return the gold table. For `own_versions`, see `build_gold`."""
    ingest_bronze(spark, sales, lake_root, fmt)
    build_silver(spark, lake_root, fmt)
    build_gold(spark, lake_root, fmt, own_versions=own_versions)
    return read_gold(spark, lake_root, fmt)


def publish_versions(spark: SparkSession, versions: DataFrame, lake_root: str, now: datetime,
                     retention_hours: float = RETENTION_HOURS, dry_run: bool = False) -> DataFrame:
    """Publish gold tables one after another, then remove the versions that were replaced more than
    `retention_hours` before `now`.

    `versions` holds the gold rows of all versions, told apart by `published_at`. Returns for each its
    published_at, n_rows and total_units_sold as published, and its state: `current`, `kept` or `removed`. A dry
    run tells the same and deletes nothing."""
    table = f"{lake_root}/{GOLD}"
    versions = materialize(spark, versions, "gold-versions")
    own, paths = lake.OwnVersions(spark), {}
    totals = versions.groupBy(F.unix_micros("published_at").alias("at")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("total_units_sold").alias("total_units_sold")).orderBy("at").collect()
    for row in totals:
        gold = versions.where(F.unix_micros("published_at") == row["at"]).select(*GOLD_COLUMNS)
        paths[row["at"]] = lake.overwrite_table(gold.repartition(*GOLD_PARTITIONS), table, partition_by=GOLD_PARTITIONS)
        own.add(table, paths[row["at"]], datetime.fromtimestamp(row["at"] / 1e6, timezone.utc))
    gone = own.outdated(table, retention_hours, now) if dry_run else own.remove_outdated(table, retention_hours, now)
    states = [(r["at"], r["n_rows"], r["total_units_sold"],
               "current" if r is totals[-1] else "removed" if paths[r["at"]] in gone else "kept") for r in totals]
    return spark.createDataFrame(states, "at long, n_rows long, total_units_sold long, state string").select(
        F.timestamp_micros("at").alias("published_at"), "n_rows", "total_units_sold", "state")


# Entry points over a data directory -------------------------------------------------------------

def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lake_dir(spark, data_dir)
    ingest_bronze(spark, read_sales(spark, data_dir), root)
    return read_bronze(spark, root)


def silver_refine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lake_dir(spark, data_dir)
    ingest_bronze(spark, read_sales(spark, data_dir), root)
    build_silver(spark, root)
    return read_silver(spark, root)


def sales_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lake_dir(spark, data_dir)
    ingest_bronze(spark, read_sales(spark, data_dir), root)
    build_silver(spark, root)
    return lake.read_lake_table(spark, f"{root}/{REJECTS}").select(*SALES_COLUMNS, "reason")


def gold_aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh(spark, read_sales(spark, data_dir), lake_dir(spark, data_dir))


def medallion_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh(spark, read_sales(spark, data_dir), lake_dir(spark, data_dir))


def order_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_duplicates(read_sales(spark, data_dir))


def gold_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lake_dir(spark, data_dir)
    refresh(spark, read_sales(spark, data_dir), root)
    return reconcile_gold(read_silver(spark, root), read_gold(spark, root))


# Reference SQL (DuckDB dialect) over the raw table `sales_records` ------------------------------

_MDY_SQL = MDY_PATTERN.strip("^$")
_VALID_SQL = f"""
  region IS NOT NULL AND country IS NOT NULL AND item_type IS NOT NULL AND sales_channel IS NOT NULL
  AND order_priority IS NOT NULL AND order_date IS NOT NULL AND order_id IS NOT NULL AND ship_date IS NOT NULL
  AND units_sold IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
  AND unit_cost IS NOT NULL AND NOT isnan(unit_cost) AND total_revenue IS NOT NULL AND NOT isnan(total_revenue)
  AND total_cost IS NOT NULL AND NOT isnan(total_cost) AND total_profit IS NOT NULL AND NOT isnan(total_profit)
"""
_DEDUPE_ORDER_SQL = """region, country, item_type, sales_channel, order_priority, od, sd, units_sold, unit_price,
  unit_cost, total_revenue, total_cost, total_profit, order_date, ship_date"""


def _parsed_sql(source: str) -> str:
    return f"""
  SELECT *,
         CASE WHEN regexp_full_match(order_date, '{_MDY_SQL}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS od,
         CASE WHEN regexp_full_match(ship_date, '{_MDY_SQL}') THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) END AS sd,
         round(CAST(total_revenue AS DECIMAL(38,6)), 2)
           = round(CAST(units_sold AS DECIMAL(20,0)) * CAST(unit_price AS DECIMAL(38,6)), 2) AS rev_ok
  FROM {source} lines
"""


def _ranked_sql(source: str, order: str) -> str:
    return f"""
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {order}) AS rn
  FROM ({_parsed_sql(source)}) p
  WHERE {_VALID_SQL} AND od IS NOT NULL AND sd IS NOT NULL AND rev_ok
"""


def silver_sql(source: str, order: str) -> str:
    """The silver rows of the valid lines in `source`; of one order's, the first by `order` stays."""
    return f"""
SELECT region, country, item_type, sales_channel, order_priority, od AS order_date, order_id, sd AS ship_date,
       units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit,
       CAST(year(od) AS INTEGER) AS order_year, CAST(month(od) AS INTEGER) AS order_month,
       CAST(day(od) AS INTEGER) AS order_day
FROM ({_ranked_sql(source, order)}) r WHERE rn = 1
"""


SILVER_REFINE_SQL = silver_sql("sales_records", _DEDUPE_ORDER_SQL)

GOLD_AGGREGATE_SQL = f"""
SELECT region, item_type, order_year, order_month, CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
       sum(total_revenue) AS total_revenue, sum(total_cost) AS total_cost, sum(total_profit) AS total_profit
FROM ({SILVER_REFINE_SQL}) s GROUP BY ALL
"""

MEDALLION_REFRESH_SQL = GOLD_AGGREGATE_SQL

BRONZE_INGEST_SQL = "SELECT * FROM sales_records"

SALES_REJECTS_SQL = f"""
SELECT region, country, item_type, sales_channel, order_priority, order_date, order_id, ship_date, units_sold,
       unit_price, unit_cost, total_revenue, total_cost, total_profit,
       CASE WHEN NOT ({_VALID_SQL}) THEN 'missing'
            WHEN od IS NULL OR sd IS NULL THEN 'bad_date'
            ELSE 'revenue_mismatch' END AS reason
FROM ({_parsed_sql("sales_records")}) p
WHERE NOT ({_VALID_SQL}) OR od IS NULL OR sd IS NULL OR NOT rev_ok
UNION ALL
SELECT region, country, item_type, sales_channel, order_priority, order_date, order_id, ship_date, units_sold,
       unit_price, unit_cost, total_revenue, total_cost, total_profit, 'duplicate' AS reason
FROM ({_ranked_sql("sales_records", _DEDUPE_ORDER_SQL)}) r WHERE rn > 1
"""

ORDER_DUPLICATES_SQL = """
SELECT order_id, CAST(sum(n) AS BIGINT) AS n_lines, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM (SELECT order_id, count(*) AS n FROM sales_records
      GROUP BY region, country, item_type, sales_channel, order_priority, order_date, order_id, ship_date,
               units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit) v
GROUP BY order_id HAVING sum(n) >= 2
"""

GOLD_RECONCILIATION_SQL = f"""
WITH a AS (
  SELECT region, order_year, CAST(sum(units_sold) AS BIGINT) AS silver_units, sum(total_revenue) AS silver_revenue
  FROM ({SILVER_REFINE_SQL}) s GROUP BY ALL
), b AS (
  SELECT region, order_year, CAST(sum(total_units_sold) AS BIGINT) AS gold_units, sum(total_revenue) AS gold_revenue
  FROM ({GOLD_AGGREGATE_SQL}) g GROUP BY ALL
)
SELECT coalesce(a.region, b.region) AS region, coalesce(a.order_year, b.order_year) AS order_year,
       a.silver_units, b.gold_units, a.silver_revenue, b.gold_revenue,
       coalesce(a.silver_units = b.gold_units AND abs(a.silver_revenue - b.gold_revenue) < 0.01, false) AS matches
FROM a FULL JOIN b ON a.region IS NOT DISTINCT FROM b.region AND a.order_year IS NOT DISTINCT FROM b.order_year
"""
