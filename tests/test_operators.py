"""The relational building blocks on small frames built here, each checked against a plain
Python version of the same rule. Every frame holds one hot group with most of the rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from marketlake.operators.dedupe import keep_smallest
from marketlake.operators.numbering import number_rows, number_within
from marketlake.operators.quantiles import interpolated_quantiles
from marketlake.operators.splits import hash_split, seeded_batches
from marketlake.operators.topk import competition_top_k, row_top_k


def _skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        rows.append((g, rnd.randint(0, 50), i))
    return rows


def test_number_within_is_a_gapless_order_per_group(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "g string, t int, id int").repartition(7)
    got = number_within(df, ["g"], ["t", "id"], out="n").collect()
    by_group = defaultdict(list)
    for r in got:
        by_group[r.g].append((r.n, r.t, r.id))
    assert len(got) == len(rows)
    for g, vals in by_group.items():
        vals.sort()
        assert [v[0] for v in vals] == list(range(len(vals)))
        assert [v[1:] for v in vals] == sorted(v[1:] for v in vals)


def test_number_within_descending_and_start(spark):
    df = spark.createDataFrame([("x", 1), ("x", 3), ("x", 2), ("y", 5)], "g string, t int")
    got = {(r.g, r.t): r.n for r in number_within(df, ["g"], [F.col("t").desc()], out="n", start=1).collect()}
    assert got == {("x", 3): 1, ("x", 2): 2, ("x", 1): 3, ("y", 5): 1}


def test_number_rows_over_whole_frame(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000).repartition(9)
    got = sorted((r.row_no, r.k) for r in number_rows(df, ["k"]).collect())
    assert got == [(i, i) for i in range(5000)]


def test_interpolated_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.gauss(0, 10)) for g in ["hot"] * 900 + ["a"] * 7 + ["b"]]
    rows += [("a", None), ("a", float("nan")), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: r for r in interpolated_quantiles(df, ["g"], "v", probs, ["p0", "q1", "q2", "q3", "p1"]).collect()}
    assert set(got) == {"hot", "a", "b"}
    for g in got:
        vals = [v for gg, v in rows if gg == g and v is not None and not math.isnan(v)]
        want = np.percentile(vals, [p * 100 for p in probs])
        assert got[g].n == len(vals)
        for name, w in zip(["p0", "q1", "q2", "q3", "p1"], want):
            assert math.isclose(got[g][name], w, rel_tol=1e-9, abs_tol=1e-9)


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(0, 4000).withColumnRenamed("id", "k")
    a = {r.k: r.split for r in hash_split(df.repartition(3), ["k"], 0.2, seed=42).collect()}
    b = {r.k: r.split for r in hash_split(df.repartition(11).orderBy(F.rand(1)), ["k"], 0.2, seed=42).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.17 < share < 0.23


def test_seeded_batches_cover_every_row_once(spark):
    df = spark.range(0, 1300).withColumnRenamed("id", "k")
    rows = seeded_batches(df, ["k"], batch_size=512, seed=5).collect()
    assert sorted(r.k for r in rows) == list(range(1300))
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.batch_no] += 1
    assert sorted(sizes.items()) == [(0, 512), (1, 512), (2, 276)]
    assert len({(r.batch_no, r.position) for r in rows}) == 1300
    again = {r.k: (r.batch_no, r.position) for r in seeded_batches(df.repartition(4), ["k"], 512, seed=5).collect()}
    assert again == {r.k: (r.batch_no, r.position) for r in rows}
    other = {r.k: (r.batch_no, r.position) for r in seeded_batches(df, ["k"], 512, seed=6).collect()}
    assert other != again


def test_keep_smallest_picks_the_least_row(spark):
    rows = [("o1", 3, "b"), ("o1", 3, "a"), ("o1", 5, "a"), ("o2", None, "z"), ("o2", 1, "y")] + [("o3", i, "x") for i in range(200)]
    df = spark.createDataFrame(rows, "k string, a int, b string")
    got = {r.k: (r.a, r.b) for r in keep_smallest(df, "k", ["a", "b"]).collect()}
    assert got == {"o1": (3, "a"), "o2": (None, "z"), "o3": (0, "x")}


def test_competition_top_k_keeps_ties(spark):
    rows = [("r", "a", 10.0), ("r", "b", 9.0), ("r", "c", 9.0), ("r", "d", 8.0), ("r", "e", None), ("s", "a", 1.0)]
    df = spark.createDataFrame(rows, "g string, item string, m double")
    got = sorted((r.g, r.item, r.rank) for r in competition_top_k(df, ["g"], "m", 2).collect())
    assert got == [("r", "a", 1), ("r", "b", 2), ("r", "c", 2), ("s", "a", 1)]


def test_row_top_k_is_exactly_k(spark):
    rows = [("u", i % 3, i) for i in range(20)]
    df = spark.createDataFrame(rows, "u string, score int, item int")
    got = [(r.rank, r.item) for r in row_top_k(df, ["u"], [F.col("score").desc(), F.col("item")], 4).orderBy("rank").collect()]
    assert got == [(1, 2), (2, 5), (3, 8), (4, 11)]
