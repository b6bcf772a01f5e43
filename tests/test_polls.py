"""Recommendations and charts from a stream of polls against a plain version over all polls at once, however the
stream cuts its batches, in whatever order polls arrive, and after a restart."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from marketlake.plans.interactions import load_ordinals
from marketlake.plans.recommend import item_popularity, transition_counts
from marketlake.sources.tables import read_table


@pytest.fixture(scope="module")
def model(spark, small_dir):
    """Transition counts {(item, lag): {next: n}}, items by popularity, and the catalogue."""
    ordinals = load_ordinals(spark, small_dir)
    counts = {}
    for r in transition_counts(ordinals).collect():
        counts.setdefault((r.item_id, r.lag), {})[r.next_item_id] = r.n
    popular = [r.item_id for r in item_popularity(ordinals).orderBy("rank").collect()]
    return counts, popular, {r.item_id: (r.title, r.genres) for r in read_table(spark, small_dir, "catalog").collect()}


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def _plain(df):
    return [(r.poll_no, r.messages) for r in df.collect()]


def _saved(spark, df, path):
    df.write.parquet(path)
    return path


def test_running_total(spark):
    from marketlake.operators.numbering import running_total

    df = spark.range(1000).select("id", F.when(F.col("id") % 10 > 0, F.col("id")).alias("v")).repartition(7)
    total, want = 0, []
    for i in range(1000):
        total += i if i % 10 else 0
        want.append((i, total))
    assert sorted((r.id, r.t) for r in running_total(df, ["id"], "v", "t").collect()) == want
