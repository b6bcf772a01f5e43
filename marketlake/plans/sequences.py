"""Sequence preparation for next-item models: id codes, per-user sequences, padded windows,
shifted training examples, validation examples and seeded batches.

Codes are dense integers per kind, kept as a (kind, raw_id, code) table rather than a driver-side
dictionary, and applied by joins. Windows keep only each user's last `max_len` events before
collecting, so no array grows with a user's full history except in `user_sequences`, which is
defined as the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.arrays import left_pad, pad_mask
from marketlake.operators.numbering import number_rows
from marketlake.operators.splits import seeded_batches
from marketlake.plans.interactions import history_sizes, load_ordinals, with_roles

DEFAULT_MAX_LEN = 100


def fit_id_encoding(events: DataFrame) -> DataFrame:
    """(kind, raw_id, code): users and items numbered from 0 in ascending id order."""
    users = number_rows(events.select(F.col("user_id").alias("raw_id")).distinct(), ["raw_id"], out="code")
    items = number_rows(events.select(F.col("item_id").alias("raw_id")).distinct(), ["raw_id"], out="code")
    return users.select(F.lit("user").alias("kind"), "raw_id", "code").unionByName(
        items.select(F.lit("item").alias("kind"), "raw_id", "code"))


def encode(df: DataFrame, mapping: DataFrame, kind: str, column: str, out: str) -> DataFrame:
    """Add the code of `column`; rows whose id has no code are dropped (inner join)."""
    codes = mapping.where(F.col("kind") == kind).select(F.col("raw_id").alias(column), F.col("code").alias(out))
    return df.join(codes, column)


def decode(df: DataFrame, mapping: DataFrame, kind: str, column: str, out: str) -> DataFrame:
    """Add the raw id of the code in `column`."""
    ids = mapping.where(F.col("kind") == kind).select(F.col("code").alias(column), F.col("raw_id").alias(out))
    return df.join(ids, column)


def _collect_codes(rows: DataFrame, order_col: str = "seq_no", code_col: str = "code") -> DataFrame:
    """Per user, the codes in `order_col` order."""
    return rows.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(code_col).alias("c")))).alias("_s")
    ).select("user_id", F.transform("_s", lambda x: x["c"]).alias("items"))


def user_sequences(ordinals: DataFrame, mapping: DataFrame) -> DataFrame:
    coded = encode(ordinals, mapping, "item", "item_id", "code")
    return _collect_codes(coded).select("user_id", "items", F.size("items").alias("length"))


def _latest(rows: DataFrame, keep: int) -> DataFrame:
    """Each user's last `keep` rows by seq_no, found from the user's size (no window)."""
    sized = rows.join(rows.groupBy("user_id").agg(F.max("seq_no").alias("_last")), "user_id")
    return sized.where(F.col("seq_no") > F.col("_last") - keep).drop("_last")


def prediction_windows(ordinals: DataFrame, mapping: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    coded = encode(_latest(ordinals, max_len), mapping, "item", "item_id", "code")
    seqs = _collect_codes(coded)
    return seqs.select("user_id", left_pad(F.col("items"), max_len).alias("window"),
                       pad_mask(F.col("items"), max_len).alias("mask"))


def training_examples(roles: DataFrame, mapping: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """Per user with two or more training events: inputs are all but the last training code,
    labels all but the first, each cut to its last max_len entries and left-padded."""
    train = roles.where(F.col("role") == "train")
    coded = encode(_latest(train, max_len + 1), mapping, "item", "item_id", "code")
    seqs = _collect_codes(coded).where(F.size("items") >= 2)
    inputs = F.slice("items", 1, F.size("items") - 1)
    labels = F.slice("items", 2, F.size("items") - 1)
    return seqs.select("user_id", left_pad(inputs, max_len).alias("inputs"), left_pad(labels, max_len).alias("labels"),
                       pad_mask(inputs, max_len).alias("mask"))


def validation_examples(roles: DataFrame, mapping: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    train = roles.where(F.col("role") == "train")
    window = _collect_codes(encode(_latest(train, max_len), mapping, "item", "item_id", "code"))
    seen = encode(train, mapping, "item", "item_id", "code").groupBy("user_id").agg(
        F.array_sort(F.collect_set("code")).alias("train_items"))
    truth = encode(roles.where(F.col("role") == "validation"), mapping, "item", "item_id", "truth").select("user_id", "truth")
    return truth.join(window, "user_id").join(seen, "user_id").select(
        "user_id", left_pad(F.col("items"), max_len).alias("window"), pad_mask(F.col("items"), max_len).alias("mask"),
        "truth", "train_items")


def shuffled_batches(examples: DataFrame, seed: int = 0, batch_size: int = 512) -> DataFrame:
    return seeded_batches(examples.select("user_id"), ["user_id"], batch_size=batch_size, seed=seed)


# Entry points over a data directory -------------------------------------------------------------

def _prepared(spark: SparkSession, data_dir: str):
    ordinals = load_ordinals(spark, data_dir)
    return ordinals, fit_id_encoding(ordinals)


def id_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared(spark, data_dir)[1]


def user_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_sequences(*_prepared(spark, data_dir))


def prediction_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_windows(*_prepared(spark, data_dir))


def training_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ordinals, mapping = _prepared(spark, data_dir)
    return training_examples(with_roles(ordinals), mapping)


def validation_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ordinals, mapping = _prepared(spark, data_dir)
    return validation_examples(with_roles(ordinals), mapping)


def shuffled_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shuffled_batches(training_examples_job(spark, data_dir))


# Reference SQL (DuckDB dialect) ------------------------------------------------------------------

from marketlake.plans.interactions import INTERACTION_ORDINAL_SQL, TRAIN_VAL_TEST_SPLIT_SQL, USABLE_EVENTS_SQL

ID_ENCODING_SQL = f"""
SELECT 'user' AS kind, user_id AS raw_id, row_number() OVER (ORDER BY user_id) - 1 AS code
FROM (SELECT DISTINCT user_id FROM ({USABLE_EVENTS_SQL}) u) a
UNION ALL
SELECT 'item', item_id, row_number() OVER (ORDER BY item_id) - 1
FROM (SELECT DISTINCT item_id FROM ({USABLE_EVENTS_SQL}) u) b
"""

_CODED_SQL = f"""
SELECT o.*, c.code FROM ({TRAIN_VAL_TEST_SPLIT_SQL}) o
JOIN (SELECT raw_id, code FROM ({ID_ENCODING_SQL}) e WHERE kind = 'item') c ON c.raw_id = o.item_id
"""

USER_SEQUENCES_SQL = f"""
SELECT user_id, list(code ORDER BY seq_no) AS items, CAST(count(*) AS INTEGER) AS length
FROM ({_CODED_SQL}) x GROUP BY user_id
"""


def _pad_sql(lst: str, n: int) -> str:
    return (f"list_concat(list_transform(range({n} - len({lst})), lambda x: CAST(-1 AS BIGINT)), {lst})")


def _mask_sql(lst: str, n: int) -> str:
    return (f"list_concat(list_transform(range({n} - len({lst})), lambda x: false), list_transform({lst}, lambda x: true))")


PREDICTION_WINDOWS_SQL = f"""
SELECT user_id, {_pad_sql('w', 100)} AS window, {_mask_sql('w', 100)} AS mask FROM (
  SELECT user_id, list(code ORDER BY seq_no) AS w FROM (
    SELECT *, max(seq_no) OVER (PARTITION BY user_id) AS last FROM ({_CODED_SQL}) x
  ) y WHERE seq_no > last - 100 GROUP BY user_id
) z
"""

TRAINING_EXAMPLES_SQL = f"""
SELECT user_id, {_pad_sql('i', 100)} AS inputs, {_pad_sql('l', 100)} AS labels, {_mask_sql('i', 100)} AS mask FROM (
  SELECT user_id, w[1:len(w) - 1][-100:] AS i, w[2:][-100:] AS l FROM (
    SELECT user_id, list(code ORDER BY seq_no) AS w FROM ({_CODED_SQL}) x WHERE role = 'train' GROUP BY user_id
  ) y WHERE len(w) >= 2
) z
"""

VALIDATION_EXAMPLES_SQL = f"""
SELECT t.user_id, {_pad_sql('w', 100)} AS window, {_mask_sql('w', 100)} AS mask, v.code AS truth, t.train_items
FROM (
  SELECT user_id, list(code ORDER BY seq_no)[-100:] AS w, list_sort(list_distinct(list(code))) AS train_items
  FROM ({_CODED_SQL}) x WHERE role = 'train' GROUP BY user_id
) t JOIN (SELECT user_id, code FROM ({_CODED_SQL}) x WHERE role = 'validation') v ON v.user_id = t.user_id
"""
