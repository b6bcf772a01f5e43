"""Reading the raw tables and the sales export.

Every raw table is one Parquet dataset named `<name>.parquet` under a data directory. Jobs read
only the columns they use, so Parquet column pruning and filter pushdown reach the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The sales export in its landed form: column names and order as exported.
SALES_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("order_priority", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("ship_date", T.StringType()),
    T.StructField("units_sold", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("total_cost", T.DoubleType()),
    T.StructField("total_profit", T.DoubleType()),
])

# Header of the public sales-records CSV export, in file order.
SALES_CSV_HEADER = [
    "Region", "Country", "Item Type", "Sales Channel", "Order Priority", "Order Date", "Order ID",
    "Ship Date", "Units Sold", "Unit Price", "Unit Cost", "Total Revenue", "Total Cost", "Total Profit",
]

CLICK_MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("published_at", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """The raw table `name` under `data_dir`, optionally projected to `columns`."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales export with its declared schema (no inference)."""
    return spark.read.schema(SALES_SCHEMA).parquet(table_path(data_dir, "sales_records"))


def normalize_name(name: str) -> str:
    return name.strip().replace(" ", "_").lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Replace spaces with underscores and lower-case every column name; collisions are errors."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def read_sales_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """A sales export written as CSV with its usual header. The declared schema is the default;
    inference costs an extra pass over the file and is only used when asked for."""
    reader = spark.read.option("header", True)
    if infer_schema:
        return normalize_columns(reader.option("inferSchema", True).csv(path))
    header_schema = T.StructType([
        T.StructField(h, f.dataType) for h, f in zip(SALES_CSV_HEADER, SALES_SCHEMA.fields)
    ])
    return normalize_columns(reader.schema(header_schema).option("enforceSchema", False).csv(path))


#: Quotes inside quoted text are doubled; outer spaces and line breaks are part of a value.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Stands for quoted empty text while a file is read. Without it, Spark would take that for a null.
EMPTY_TEXT = "\x01empty\x01"


def _of_type(schema: T.StructType, kind: type[T.DataType]) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, kind)]


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result table as CSV with a header (one directory of part files), in place of an earlier
    one. Nulls are empty, empty text is quoted, and lists become JSON text."""
    lists = _of_type(df.schema, T.ArrayType)
    flat = df.select(*[F.to_json(c).alias(c) if c in lists else F.col(c) for c in df.columns])
    flat.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that `write_csv` wrote, with the names and types of `schema`."""
    lists = _of_type(schema, T.ArrayType)
    flat = T.StructType([T.StructField(f.name, T.StringType() if f.name in lists else f.dataType) for f in schema])
    rows = spark.read.schema(flat).options(multiLine=True, emptyValue=EMPTY_TEXT, **CSV_OPTIONS).csv(path)

    def value(f: T.StructField) -> Column:
        if f.name in lists:
            return F.from_json(f.name, f.dataType).alias(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name)).alias(f.name)
        return F.col(f.name)

    return rows.select(*[value(f) for f in schema])
