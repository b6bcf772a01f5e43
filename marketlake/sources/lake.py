"""Path-addressed lake tables with atomic overwrite, compaction and retention.

Without a table format on the classpath, an overwrite writes a complete new version directory
(`v00000001`, `v00000002`, ...) and readers take the newest one that carries Spark's `_SUCCESS`
marker. A reader therefore never sees a half-written table, a rerun replaces the table, and a job
may read a table and write its next version in the same plan. This assumes one writer per table.
When Delta is installed, `fmt="delta"` uses its own overwrite, OPTIMIZE and VACUUM instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PREFIX = "v"
_DIGITS = 8


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str, int]]:
    """(version, path, commit time in ms) of committed versions, oldest first."""
    fs, jpath, jvm = _hadoop(spark, table_dir)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit()):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(marker):
            out.append((int(name[1:]), status.getPath().toString(), fs.getFileStatus(marker).getModificationTime()))
    return sorted(out)


def _version_dir(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{version:0{_DIGITS}d}"


def _delta():
    try:
        from delta.tables import DeltaTable
    except ImportError as exc:
        raise RuntimeError("fmt='delta' needs the delta-spark package on the classpath") from exc
    return DeltaTable


def table_exists(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> bool:
    if fmt == "delta":
        return _delta().isDeltaTable(spark, table_dir)
    return bool(_versions(spark, table_dir))


def current_path(spark: SparkSession, table_dir: str) -> str:
    versions = _versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return versions[-1][1]


def read_lake_table(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    """The current contents of a lake table."""
    if fmt == "delta":
        return spark.read.format("delta").load(table_dir)
    return spark.read.parquet(current_path(spark, table_dir))


def overwrite_table(df: DataFrame, table_dir: str, partition_by: Sequence[str] = (),
                    fmt: str = "parquet", max_records_per_file: int = 0) -> str:
    """Replace the table's whole contents with `df` and return the written location."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if fmt == "delta":
        _delta()
        writer.format("delta").save(table_dir)
        return table_dir
    versions = _versions(df.sparkSession, table_dir)
    target = _version_dir(table_dir, versions[-1][0] + 1 if versions else 1)
    writer.parquet(target)
    return target


def _data_files_per_dir(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """(file count, bytes) of data files per directory under `path`, from file-system metadata;
    markers and hidden files are left out."""
    fs, jpath, _ = _hadoop(spark, path)
    out: dict[str, tuple[int, int]] = {}
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        parent = status.getPath().getParent().toString()
        n, size = out.get(parent, (0, 0))
        out[parent] = (n + 1, size + status.getLen())
    return out


def compact_table(spark: SparkSession, table_dir: str, partition_by: Sequence[str] = (),
                  target_bytes: int = 128 * 1024 * 1024, fmt: str = "parquet",
                  schema: T.StructType | None = None) -> str:
    """Rewrite the current version as fewer, larger files; the rows are unchanged. A partitioned table
    needs its `schema`, as the type of a partition column can't be told from folder names.

    The file count comes from the stored size, read from file-system metadata rather than by
    scanning rows. Partitioned tables are clustered by their partition columns so that each
    partition directory receives few files. When no directory holds more files than its size
    needs, the table is already compact and is left as it is."""
    if fmt == "delta":
        _delta().forPath(spark, table_dir).optimize().executeCompaction()
        return table_dir
    source = current_path(spark, table_dir)
    layout = _data_files_per_dir(spark, source)
    if all(n <= max(1, math.ceil(size / target_bytes)) for n, size in layout.values()):
        return source
    n_files = max(1, math.ceil(sum(size for _, size in layout.values()) / target_bytes))
    df = (spark.read.schema(schema) if schema else spark.read).parquet(source)
    if partition_by:
        df = df.repartition(n_files, *partition_by)
    else:
        df = df.repartition(n_files)
    return overwrite_table(df, table_dir, partition_by=partition_by)


_VACUUM_SCHEMA = T.StructType([
    T.StructField("table_dir", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("replaced_at", T.TimestampType()),
])


def vacuum_plan(spark: SparkSession, table_dir: str, retention_hours: float = 168,
                now: datetime | None = None, fmt: str = "parquet") -> DataFrame:
    """Version directories that the table no longer uses and that were replaced more than
    `retention_hours` ago. This is a dry run: the listing is returned, nothing is deleted."""
    if fmt == "delta":
        _delta()
        return spark.sql(f"VACUUM delta.`{table_dir}` RETAIN {retention_hours} HOURS DRY RUN")
    versions = _versions(spark, table_dir)
    now_ms = (now or datetime.now(timezone.utc)).timestamp() * 1000
    rows = []
    for (ver, path, _), (_, _, replaced_ms) in zip(versions, versions[1:]):
        if replaced_ms < now_ms - retention_hours * 3600 * 1000:
            rows.append((table_dir, path, ver, datetime.fromtimestamp(replaced_ms / 1000, timezone.utc)))
    return spark.createDataFrame(rows, _VACUUM_SCHEMA)


class OwnVersions:
    """The versions of tables that this process has written, so that it can remove them some time after
    they were replaced. Versions of other runs are never touched."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: dict[str, list[tuple[datetime, str]]] = {}

    def add(self, table_dir: str, path: str, published_at: datetime | None = None) -> None:
        """Note that this run has written `path` as the newest version of the table."""
        versions = self._written.setdefault(table_dir, [])
        path = f"{table_dir.rstrip('/')}/{path.rstrip('/').rsplit('/', 1)[-1]}"  # one spelling for each version
        if path not in [known for _, known in versions]:
            versions.append((published_at or datetime.now(timezone.utc), path))

    def outdated(self, table_dir: str, retention_hours: float = 168, now: datetime | None = None) -> list[str]:
        """The versions that were replaced more than `retention_hours` ago. Deletes nothing."""
        limit = (now or datetime.now(timezone.utc)) - timedelta(hours=retention_hours)
        versions = self._written.get(table_dir, [])
        return [path for (_, path), (replaced_at, _) in zip(versions, versions[1:]) if replaced_at < limit]

    def remove_outdated(self, table_dir: str, retention_hours: float = 168, now: datetime | None = None) -> list[str]:
        """Delete the files of the outdated versions and return their paths. The newest version always stays."""
        gone = self.outdated(table_dir, retention_hours, now)
        for path in gone:
            fs, jpath, _ = _hadoop(self._spark, path)
            fs.delete(jpath, True)
        self._written[table_dir] = [v for v in self._written.get(table_dir, []) if v[1] not in gone]
        return gone


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Path, size and modification time of every file under `root`, listed by Spark without
    reading file contents."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
        .select(F.col("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
