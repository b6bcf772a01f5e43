"""Fixed-length, left-padded windows over item sequences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAD = -1


def last_n(items: Column, n: int) -> Column:
    """The last n entries of an array (all of it when shorter)."""
    size = F.size(items)
    return F.when(size > n, F.slice(items, size - n + 1, n)).otherwise(items)


def left_pad(items: Column, n: int, pad: int = PAD) -> Column:
    """Keep the last n entries and pad on the left with `pad` to exactly n entries."""
    kept = last_n(items, n)
    gap = F.greatest(F.lit(n) - F.size(kept), F.lit(0))
    return F.concat(F.array_repeat(F.lit(pad).cast("bigint"), gap), kept)


def pad_mask(items: Column, n: int) -> Column:
    """n booleans, true where `left_pad(items, n)` holds a real entry."""
    real = F.least(F.size(items), F.lit(n))
    return F.concat(F.array_repeat(F.lit(False), F.lit(n) - real), F.array_repeat(F.lit(True), real))
