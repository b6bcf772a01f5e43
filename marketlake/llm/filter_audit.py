"""How filters interact: what each filter removes, in every order in which they can be applied.

Spark counts the documents of each part by the set of filters that they fail (a bit mask). These few counts
make a decision diagram for each part: every level asks one filter, passed or failed, and the leaves hold
the counts. Equal subdiagrams are stored once. Swapping two adjacent levels gives the diagram of another
order, and such swaps lead through all orders. On the path on which everything passes, the branch that is
left behind at each level holds what that filter removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.sources.tables import read_table

SPACES = r"\x20\x09-\x0D"
STEP_SCHEMA = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
               "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")
#: With n filters there are n! orders.
MAX_FILTERS = 8


# Diagrams -------------------------------------------------------------------------------------------
# A diagram is a pair (passed, failed) of diagrams of the filters that follow; a leaf is a tuple of counts.

def diagram(leaves: dict[int, tuple], filters: Sequence[int], mask: int = 0):
    """The diagram that asks `filters` (bit numbers) in this order. `leaves` maps masks to counts."""
    if not filters:
        return leaves.get(mask, (0, 0, 0))
    bit, rest = 1 << filters[0], filters[1:]
    return diagram(leaves, rest, mask), diagram(leaves, rest, mask | bit)


@lru_cache(maxsize=100_000)
def weight(node) -> tuple:
    """The sum of all leaves below `node`."""
    if isinstance(node[0], int):
        return node
    return tuple(a + b for a, b in zip(weight(node[0]), weight(node[1])))


@lru_cache(maxsize=100_000)
def swap_levels(node, level: int):
    """The same counts with the filters at `level` and the level below it asked in the other order."""
    if level:
        return swap_levels(node[0], level - 1), swap_levels(node[1], level - 1)
    (both_passed, second_failed), (first_failed, both_failed) = node
    return (both_passed, first_failed), (second_failed, both_failed)


def all_orders(node, filters: Sequence[int]) -> Iterator[tuple[tuple[int, ...], tuple]]:
    """(order, diagram) for every order of `filters`, each one adjacent swap away from the one before."""
    order = list(filters)
    yield tuple(order), node
    for level in _swaps(len(order)):
        order[level], order[level + 1] = order[level + 1], order[level]
        node = swap_levels(node, level)
        yield tuple(order), node


def _swaps(n: int) -> Iterator[int]:
    """Levels to swap, one after another, so that all orders of n filters appear once. The last filter
    moves through the others, up and down in turn; at either end the others take their next step."""
    if n < 2:
        return
    upwards = True
    for other in [*_swaps(n - 1), None]:
        yield from range(n - 2, -1, -1) if upwards else range(n - 1)
        if other is not None:
            yield other + 1 if upwards else other
        upwards = not upwards


def _audit(names: str):
    n = len(names)

    def audit(counts: pd.DataFrame) -> pd.DataFrame:
        leaves = {int(r.mask): (int(r.n), int(r.n_good), int(r.n_toxic)) for r in counts.itertuples()}
        fails = [sum(v[0] for mask, v in leaves.items() if mask >> i & 1) for i in range(n)]
        steps, shapley = [], [0] * n
        for order, node in all_orders(diagram(leaves, range(n)), range(n)):
            label = "".join(names[i] for i in order)
            for step, i in enumerate(order, 1):
                node, failed = node
                removed, good, toxic = weight(failed)
                shapley[i] += removed
                steps.append((label, step, weight(node)[0], removed, fails[i] - removed, leaves.get(1 << i, (0,))[0], good, toxic, i))
        rows = pd.DataFrame([(counts["part"].iloc[0], *s[:-1], shapley[s[-1]]) for s in steps],
                            columns=[c.split()[0] for c in STEP_SCHEMA.split(", ")])
        return rows

    return audit


def audit_filters(docs: DataFrame, fails: dict[str, Column], part: Column, good: Column, toxic: Column,
                  weight_col: str | None = None) -> DataFrame:
    """One row for each part, order of the filters and step (the columns of `STEP_SCHEMA`).

    `fails` maps one-letter filter names to conditions on `docs`; null counts as passed. `good` and `toxic`
    mark documents whose loss is counted on its own. `shapley` sums what the step's filter removes over all
    orders. A null part is empty text. `weight_col` holds the number of documents that a row stands for."""
    if not 0 < len(fails) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited, not {len(fails)}")
    mask = sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(fails.values())), F.lit(0))
    n = F.col(weight_col) if weight_col else F.lit(1)
    counts = docs.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), n.cast("bigint").alias("n"),
                         good.alias("good"), toxic.alias("toxic"))
    counts = counts.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("good"), F.col("n"))), F.lit(0)).alias("n_good"),
        F.coalesce(F.sum(F.when(F.col("toxic"), F.col("n"))), F.lit(0)).alias("n_toxic"))
    return counts.groupBy("part").applyInPandas(_audit("".join(fails)), STEP_SCHEMA)


# Filters of the documents ---------------------------------------------------------------------------

def text_flags(text: Column) -> dict[str, Column]:
    """A: fewer than 100 words. B: fewer than 80 % of the words are distinct. C: over 10 % of the characters
    are capitals A to Z. D: has a character that marks code or tables."""
    words = F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": n_words < 100,
        "B": 100 * n_distinct < 80 * n_words,
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def with_repeats(docs: DataFrame, keys: Sequence[str], id_col: str, digest_col: str) -> DataFrame:
    """Counts (`n`) of `docs` by `keys` and by `repeated`: whether a smaller id has the same digest.

    Copies are counted before they are compared, so a text with very many copies is a few rows by then.
    Rows without an id come after all others."""
    last = F.coalesce(F.col(id_col), F.lit(2**63 - 1)).alias("_id")
    per_id = docs.groupBy(digest_col, *keys, last).agg(F.count(F.lit(1)).alias("_n"))
    groups = per_id.groupBy(digest_col, *keys).agg(
        F.sum("_n").alias("_all"), F.min("_id").alias("_first"), F.min_by("_n", "_id").alias("_n_first"))
    smallest = F.min("_first").over(Window.partitionBy(digest_col))
    firsts = groups.withColumn("_n_new", F.when(F.col("_first") == smallest, F.col("_n_first")).otherwise(0))
    return firsts.select(*keys, F.explode(F.array(
        F.struct(F.lit(False).alias("repeated"), F.col("_n_new").alias("n")),
        F.struct(F.lit(True).alias("repeated"), (F.col("_all") - F.col("_n_new")).alias("n")))).alias("_c")
    ).select(*keys, "_c.repeated", "_c.n").where("n > 0")


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five filters on documents, by language: those of `text_flags`, and E for a text that a
    document with a smaller id has too. `labels` tells good and toxic documents; of an id's labels any counts."""
    flags = text_flags(F.col("text"))
    marked = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "lang", F.sha2("text", 256).alias("digest"), *[c.alias(name) for name, c in flags.items()])
    judged = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    keys = ["lang", *flags, "good", "toxic"]
    counted = with_repeats(marked.join(judged, "doc_id", "left"), keys, "doc_id", "digest")
    return audit_filters(counted, {name: F.col(name) for name in flags} | {"E": F.col("repeated")},
                         F.col("lang"), F.col("good"), F.col("toxic"), weight_col="n")


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_documents(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]),
                           read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"]))
