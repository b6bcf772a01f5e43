"""Row numbers within groups that stay balanced when one group holds a large share of the rows.

`row_number()` over `Window.partitionBy(group)` sends a whole group to one task, so a single hot
key (a crawler account, a dominant region) becomes one straggler that sorts its rows alone. Here
the rows are range-partitioned on (group, order keys) instead, which splits a hot group over many
tasks. Each task tags its rows with a position; a small table of per-task, per-group counts turns
positions into global numbers. Only that table, with about one row per group plus one per task,
is windowed by group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.plans.workspace import materialize


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_within(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column],
                  out: str = "seq_no", start: int = 0) -> DataFrame:
    """Add `out`: start, start+1, ... within each group, following `order_by` (ascending unless the
    column says otherwise). Rows that tie on every ordering column get distinct numbers in an
    unspecified order. With no group columns the numbering runs over the whole frame."""
    group_cols = list(group_cols)
    sort_keys = [_as_col(g) for g in group_cols] + [_as_col(o) for o in order_by]
    # Written once: range bounds are sampled, so two evaluations could deal the rows out differently
    # and the counts would not belong to the positions.
    tagged = materialize(df.sparkSession, (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_nw_part", F.spark_partition_id())
        .withColumn("_nw_pos", F.monotonically_increasing_id())
    ), "numbered")
    counts = tagged.groupBy("_nw_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_nw_n"), F.min("_nw_pos").alias("_nw_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_nw_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        F.col("_nw_part").alias("_nw_opart"),
        *[F.col(g).alias(f"_nw_g{i}") for i, g in enumerate(group_cols)],
        F.col("_nw_first"),
        F.coalesce(F.sum("_nw_n").over(earlier), F.lit(0)).alias("_nw_before"),
    )
    cond = [tagged["_nw_part"] == offsets["_nw_opart"]] + [
        tagged[g].eqNullSafe(offsets[f"_nw_g{i}"]) for i, g in enumerate(group_cols)
    ]
    joined = tagged.join(offsets, reduce(lambda a, b: a & b, cond))
    numbered = joined.withColumn(
        out, (F.col("_nw_before") + F.col("_nw_pos") - F.col("_nw_first") + F.lit(start)).cast("bigint")
    )
    return numbered.select(*df.columns, out)


def number_rows(df: DataFrame, order_by: Sequence[str | Column], out: str = "row_no",
                start: int = 0) -> DataFrame:
    """Global row numbers in `order_by` order without funnelling the frame through one task."""
    return number_within(df, [], order_by, out=out, start=start)


def running_total(df: DataFrame, order_by: Sequence[str], value: str, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over this row and all before it in `order_by` order, nulls as 0. Rows are
    summed within ranges of that order, and a small table of the ranges' sums connects them. `order_by`
    should tell all rows apart; those that tie are taken in any order."""
    ranged = materialize(df.sparkSession, df.repartitionByRange(*order_by).withColumn("_rt_part", F.spark_partition_id()), "ranged")
    amount = F.coalesce(F.col(value), F.lit(0))
    sums = ranged.groupBy("_rt_part").agg(F.sum(amount).alias("_rt_sum"))
    before = sums.select("_rt_part", F.coalesce(F.sum("_rt_sum").over(
        Window.orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_rt_before"))
    within = F.sum(amount).over(Window.partitionBy("_rt_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.withColumn(out, within).join(F.broadcast(before), "_rt_part").withColumn(
        out, F.col(out) + F.col("_rt_before")).select(*df.columns, out)
