"""Deterministic, partitioning-independent splits and shuffles driven by a seed and row keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.numbering import number_rows

_BUCKETS = 1_000_000


def hash_unit(seed: int, key_cols: Sequence[str]) -> Column:
    """A value in [0, 1) that depends only on the seed and the key columns."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(c) for c in key_cols])
    return F.pmod(h, F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def hash_split(df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.2, seed: int = 42,
               out: str = "split") -> DataFrame:
    """Label each row 'train' or 'test' from a hash of (seed, key). Unlike `randomSplit`, the
    result does not change with partitioning or row order."""
    return df.withColumn(
        out, F.when(hash_unit(seed, key_cols) < test_fraction, F.lit("test")).otherwise(F.lit("train"))
    )


def seeded_batches(df: DataFrame, key_cols: Sequence[str], batch_size: int = 512, seed: int = 0,
                   batch_col: str = "batch_no", pos_col: str = "position") -> DataFrame:
    """Shuffle rows by a seeded hash of their key and cut the order into batches of batch_size.

    Rows are numbered globally with the balanced numbering operator, so no single task or the
    driver sees the whole frame."""
    keyed = df.withColumn("_sb_h", F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(c) for c in key_cols]))
    numbered = number_rows(keyed, ["_sb_h", *key_cols], out="_sb_n")
    return numbered.select(
        *df.columns,
        F.floor(F.col("_sb_n") / batch_size).cast("bigint").alias(batch_col),
        F.pmod(F.col("_sb_n"), F.lit(batch_size)).cast("int").alias(pos_col),
    )
