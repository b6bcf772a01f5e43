"""Connected components of a graph given as a table of links, by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.plans.workspace import discard, materialize


def _hook(links: DataFrame, to_larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it: the larger neighbours, or the
    smaller ones and the node itself. Both keep the components as they are."""
    if to_larger:
        links = links.union(links.select("b", "a"))
    root = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    root = root.select("node", F.least("node", "root").alias("root"))
    joined = links.join(root, F.col("a") == F.col("node"))
    if to_larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return joined.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
        root.select("node", "root"))


def _all_on_roots(links: DataFrame) -> bool:
    """Whether every node has one link, to a node without any."""
    counted = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(
        links.select("b", F.lit(0)).distinct()).groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return counted.where("up > 1 OR (up = 1 AND n > 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node that can be reached from it, for every node of the
    undirected `links` (a, b).

    Alternates between hooking larger and smaller neighbours to the smallest one until every node
    hangs on its root. Each round is a pair of joins that Spark can split at popular nodes, and is
    written to shared storage, so a lost executor costs no more than a round."""
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = materialize(spark, links, "links")
    while not _all_on_roots(links):
        hooked = _hook(links, to_larger=True).where("a <> b").distinct()
        last, links = links, materialize(spark, _hook(hooked, to_larger=False).where("a <> b").distinct(), "links")
        discard(last)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def add_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The written `groups` (as from `connected_components`) with more `links` (a, b). Of these, one is kept between
    any two components, so members of a large one cost nothing more."""
    for end in "ab":
        links = links.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")), end, "left")
    merged = connected_components(links.select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b")))
    merged = merged.select(F.col("node").alias("old"), F.col("component").alias("new"))
    return groups.join(merged, F.col("component") == F.col("old"), "full").select(
        F.coalesce("node", "old").alias("node"), F.coalesce("new", "component").alias("component"))
