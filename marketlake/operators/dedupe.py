"""Keyed deduplication with a total order, so reruns keep the same row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_smallest(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by `order_cols` compared left to right.

    Expressed as `min(struct(...))`, a hash aggregate with map-side partial aggregation, so
    duplicate-heavy keys are combined before the shuffle and nothing is sorted."""
    order_cols = list(order_cols)
    best = df.groupBy(key).agg(F.min(F.struct(*order_cols)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in order_cols]).select(*df.columns)
