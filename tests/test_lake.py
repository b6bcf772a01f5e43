"""Lake tables on storage: atomic versioned overwrite and compaction sized from stored bytes."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from marketlake.plans import medallion
from marketlake.sources import lake


def _data_files(path):
    return sorted(
        os.path.join(d, f) for d, _, files in os.walk(path) for f in files if not f.startswith(("_", "."))
    )


def test_compaction_merges_small_files_and_keeps_rows(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("g"))
    first = lake.overwrite_table(df.repartition(5), table)
    assert len(_data_files(first)) == 5
    compacted = lake.compact_table(spark, table)
    assert compacted != first and len(_data_files(compacted)) == 1
    got = sorted(tuple(r) for r in lake.read_lake_table(spark, table).collect())
    assert got == sorted(tuple(r) for r in df.collect())


def test_compacting_a_compact_table_writes_no_new_version(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.range(100).select(F.col("id"), (F.col("id") % 3).alias("g"))
    written = os.path.basename(lake.overwrite_table(df.repartition(1), table))
    assert os.path.basename(lake.compact_table(spark, table)) == written
    assert os.listdir(table) == [written]


def test_partitioned_compaction_leaves_one_file_per_partition(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.range(600).select(F.col("id"), (F.col("id") % 3).alias("g"))
    lake.overwrite_table(df.repartition(4), table, partition_by=["g"])
    compacted = lake.compact_table(spark, table, partition_by=["g"])
    per_dir = {}
    for f in _data_files(compacted):
        per_dir[os.path.dirname(f)] = per_dir.get(os.path.dirname(f), 0) + 1
    assert len(per_dir) == 3 and set(per_dir.values()) == {1}
    assert lake.read_lake_table(spark, table).count() == 600


def test_compaction_keeps_partition_values_as_text(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "007"), (2, "007"), (3, "12")], "id int, g string")
    lake.overwrite_table(df.repartition(3), table, partition_by=["g"])
    lake.compact_table(spark, table, partition_by=["g"], schema=df.schema)
    assert sorted(os.listdir(lake.current_path(spark, table).removeprefix("file:")))[-2:] == ["g=007", "g=12"]


def test_own_versions_are_removed_some_time_after_they_were_replaced(spark, tmp_path):
    now = datetime(2020, 1, 31, tzinfo=timezone.utc)
    rows = [("Asia", "Toys", 2015, 1, units, 1.0, 1.0, 1.0, now - timedelta(hours=60 * age))
            for age, units in enumerate([9, 8, 7, 6, 5, 4]) for _ in range(age + 1)]
    versions = spark.createDataFrame(rows, "region string, item_type string, order_year int, order_month int, total_units_sold long, "
                                           "total_revenue double, total_cost double, total_profit double, published_at timestamp")
    foreign = lake.overwrite_table(spark.range(3), f"{tmp_path}/{medallion.GOLD}")
    want = [(6, 24, "removed"), (5, 25, "removed"), (4, 24, "kept"), (3, 21, "kept"), (2, 16, "kept"), (1, 9, "current")]
    for dry_run, left in ((True, 7), (False, 11)):
        got = medallion.publish_versions(spark, versions, str(tmp_path), now, dry_run=dry_run)
        assert [tuple(r)[1:] for r in got.orderBy("published_at").collect()] == want
        assert len(os.listdir(tmp_path / medallion.GOLD)) == left
    assert os.path.isdir(foreign) and medallion.read_gold(spark, str(tmp_path)).count() == 1


def test_repeated_refresh_removes_its_old_gold(spark, small_dir, tmp_path):
    from marketlake.sources.tables import read_sales

    root, own = str(tmp_path), lake.OwnVersions(spark)
    for _ in range(2):
        medallion.ingest_bronze(spark, read_sales(spark, small_dir), root)
        medallion.build_silver(spark, root)
        medallion.build_gold(spark, root, retention_hours=0, own_versions=own)
    assert len(os.listdir(tmp_path / medallion.GOLD)) == 1
    assert own.remove_outdated(f"{root}/{medallion.GOLD}", 0) == []
    assert medallion.read_gold(spark, root).count() > 0
