"""Joining a large table with one that may be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that every executor can hold: about 16 MB.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A written table of a few numeric columns, marked for broadcast if it has at most `max_rows` rows.
    A larger one is returned as it is, and Spark shuffles both sides of the join."""
    return F.broadcast(table) if table.count() <= max_rows else table
