"""Where jobs that write tables keep them.

Written tables go under the session's shared checkpoint directory (`spark.checkpoint.dir`),
which a cluster points at shared storage. Each input directory gets its own sub-folder so runs
over different inputs never mix."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: With this setting, Spark removes the shuffle files of each query as soon as it ends, not when the plan is
#: garbage-collected. For jobs of many written steps, which would otherwise fill the executors' disks.
SHORT_LIVED_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
#: The folder of each table that `materialize` has written in this process.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. When none is configured, a folder inside the
    session's warehouse directory (shared storage on a cluster) is registered and used."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_marketlake_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def lake_dir(spark: SparkSession, data_dir: str, explicit: str | None = None) -> str:
    """The lake folder for tables derived from `data_dir`."""
    if explicit:
        return explicit.rstrip("/")
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/marketlake/{tag}"


def run_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A fresh folder for one run of a streaming job (its checkpoint and sinks)."""
    return f"{lake_dir(spark, data_dir)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, name: str = "staged") -> DataFrame:
    """`df` computed once, written as a Parquet table under the shared checkpoint folder, and
    read back.

    Plans that use the result several times (self-joins, unions of branches) neither recompute
    it nor carry its lineage, a lost executor costs a re-read rather than a recomputation, and
    the optimizer sees the table's real size, so small results can still be broadcast."""
    path = f"{checkpoint_root(spark)}/marketlake/staged/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that `materialize` returned, once nothing reads them any more. Others are
    left alone."""
    for table in tables:
        if path := _written.pop(table, None):
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str | int | bool]) -> Iterator[None]:
    """The session with other settings for the queries that run inside; the old ones come back after it."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
