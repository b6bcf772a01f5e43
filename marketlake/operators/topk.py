"""Ranked top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def competition_top_k(df: DataFrame, group_cols: Sequence[str], measure: str, k: int,
                      rank_col: str = "rank") -> DataFrame:
    """Rows whose competition rank by `measure` (descending, nulls last) is at most k.

    Ties share a rank and leave a gap, so a group may return more than k rows. The filter sits
    next to the window, which lets Spark plan a group limit before the full sort."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).where(F.col(rank_col) <= k)


def row_top_k(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int,
              rank_col: str = "rank") -> DataFrame:
    """Exactly the first k rows per group under a total order `order_by`, numbered from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
