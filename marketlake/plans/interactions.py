"""Interaction datasets: usable events, per-user ordinals, hold-out roles and dataset figures.

A usable event has a user, an item that exists in the catalogue and a time; repeated rows stay
separate events. Per-user numbering uses the balanced numbering operator, so the crawler account
that produces a large share of all events is spread over many tasks instead of one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import must
from marketlake.operators.numbering import number_within
from marketlake.plans.workspace import materialize
from marketlake.sources.tables import read_table


def usable_events(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """(user_id, item_id, ts) of events with all three present and the item in the catalogue.
    The catalogue check is a semi-join; Spark broadcasts the catalogue when its measured size
    allows and shuffles both sides otherwise."""
    present = interactions.where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts").isNotNull()
    ).select("user_id", "item_id", "ts")
    return present.join(catalog.select("item_id"), "item_id", "left_semi").select("user_id", "item_id", "ts")


def interaction_ordinal(events: DataFrame) -> DataFrame:
    """Each user's events numbered from 0 by time, ties broken by item id."""
    numbered = number_within(events, ["user_id"], ["ts", "item_id"], out="seq_no")
    return numbered.select("user_id", "seq_no", "item_id", "ts")


def history_sizes(ordinals: DataFrame) -> DataFrame:
    """(user_id, n_events): combined map-side, so a heavy user costs one row per task."""
    return ordinals.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_events"))


def with_roles(ordinals: DataFrame) -> DataFrame:
    """Label events 'test' (last), 'validation' (the one before) or 'train' (all earlier)."""
    sized = ordinals.join(history_sizes(ordinals), "user_id")
    role = (
        F.when(F.col("seq_no") == F.col("n_events") - 1, F.lit("test"))
        .when(F.col("seq_no") == F.col("n_events") - 2, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return sized.select("user_id", "seq_no", "item_id", "ts", "n_events", role.alias("role"))


def train_val_test_split(ordinals: DataFrame) -> DataFrame:
    return with_roles(ordinals).select("user_id", "seq_no", "item_id", "role")


def interaction_stats(interactions: DataFrame, events: DataFrame) -> DataFrame:
    per_user = history_sizes(events)
    usable = events.agg(
        F.count(F.lit(1)).alias("n_usable"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    total = interactions.agg(F.count(F.lit(1)).alias("n_rows"))
    longest = per_user.agg(F.coalesce(F.max("n_events"), F.lit(0)).cast("bigint").alias("max_history"))
    return total.join(usable).join(longest).select("n_rows", "n_usable", "n_users", "n_items", "max_history")


def user_activity(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("item_id").alias("n_items"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def approx_distinct_users(interactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users: fixed-size state whatever the number of users."""
    return interactions.agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def dimension_consistency(interactions: DataFrame, members: DataFrame, catalog: DataFrame,
                          strict: bool = False) -> DataFrame:
    """Interaction ids missing from members or catalog, with the number of rows carrying them.

    Ids are counted first (map-side combined), then anti-joined with the dimension. In strict
    mode the returned plan fails as soon as it produces a row."""
    users = interactions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    items = interactions.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows"))
    bad_users = users.join(members.select("user_id"), "user_id", "left_anti").select(
        F.lit("user_id").alias("column"), F.col("user_id").alias("bad_id"), "n_rows")
    bad_items = items.join(catalog.select("item_id"), "item_id", "left_anti").select(
        F.lit("item_id").alias("column"), F.col("item_id").alias("bad_id"), "n_rows")
    out = bad_users.unionByName(bad_items)
    if strict:
        out = out.where(must(F.col("bad_id").isNull(), F.concat(
            F.lit("id missing from its dimension: "), F.col("column"), F.lit(" "), F.col("bad_id").cast("string"))))
    return out


# Entry points over a data directory -------------------------------------------------------------

def load_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_events(read_table(spark, data_dir, "interactions"), read_table(spark, data_dir, "catalog"))


def load_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered usable events, computed once per job: the jobs built on them use the histories
    several times over (pairs, tails, roles), and renumbering for each use would repeat a sort of
    the whole table."""
    return materialize(spark, interaction_ordinal(load_usable(spark, data_dir)), "ordinals")


def interaction_ordinal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ordinals(spark, data_dir)


def train_val_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_val_test_split(load_ordinals(spark, data_dir))


def interaction_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return interaction_stats(read_table(spark, data_dir, "interactions"), load_usable(spark, data_dir))


def user_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity(load_usable(spark, data_dir))


def approx_distinct_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_users(read_table(spark, data_dir, "interactions", ["user_id"]))


def dimension_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_consistency(
        read_table(spark, data_dir, "interactions", ["user_id", "item_id"]),
        read_table(spark, data_dir, "members", ["user_id"]),
        read_table(spark, data_dir, "catalog", ["item_id"]),
    )


# Reference SQL (DuckDB dialect) over `interactions`, `members` and `catalog` --------------------

USABLE_EVENTS_SQL = """
SELECT user_id, item_id, ts FROM interactions
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
  AND item_id IN (SELECT item_id FROM catalog)
"""

INTERACTION_ORDINAL_SQL = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id) - 1 AS seq_no, item_id, ts
FROM ({USABLE_EVENTS_SQL}) u
"""

TRAIN_VAL_TEST_SPLIT_SQL = f"""
SELECT user_id, seq_no, item_id,
       CASE WHEN seq_no = n - 1 THEN 'test' WHEN seq_no = n - 2 THEN 'validation' ELSE 'train' END AS role
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM ({INTERACTION_ORDINAL_SQL}) o) t
"""

INTERACTION_STATS_SQL = f"""
SELECT (SELECT count(*) FROM interactions) AS n_rows, count(*) AS n_usable,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM ({USABLE_EVENTS_SQL}) x GROUP BY user_id) y) AS max_history
FROM ({USABLE_EVENTS_SQL}) u
"""

USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS n_events, count(DISTINCT item_id) AS n_items, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({USABLE_EVENTS_SQL}) u GROUP BY user_id
"""

DIMENSION_CONSISTENCY_SQL = """
SELECT 'user_id' AS "column", user_id AS bad_id, count(*) AS n_rows FROM interactions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM members WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'item_id', item_id, count(*) FROM interactions
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM catalog WHERE item_id IS NOT NULL) GROUP BY item_id
"""
