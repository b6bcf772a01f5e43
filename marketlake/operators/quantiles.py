"""Exact order statistics and interpolated quantiles per group.

`percentile` keeps every distinct value of a group in one aggregation buffer, which does not
survive a group holding a third of a large table. Here values are numbered within their group
by the balanced numbering operator, and only the rows at the needed ranks are kept."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.numbering import number_within


def interpolated_quantiles(df: DataFrame, group_cols: Sequence[str], value: str,
                           probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row per group with `n` (non-null values) and one column per probability.

    For sorted values x1..xn and p, h = (n-1)p and the result is x(floor h + 1) plus
    (h - floor h) times the gap to the next value, the usual linear interpolation."""
    group_cols = list(group_cols)
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value))).select(
        *group_cols, F.col(value).cast("double").alias("_q_v")
    )
    ranked = number_within(vals, group_cols, ["_q_v"], out="_q_rank", start=1)
    sizes = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    targets = sizes.select(
        *group_cols, "n",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("qi"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)
        ])).alias("_q"),
    ).select(
        *group_cols, "n", F.col("_q.qi").alias("qi"),
        ((F.col("n") - 1) * F.col("_q.p")).alias("h"),
    ).select(
        *group_cols, "n", "qi",
        (F.floor("h") + 1).cast("bigint").alias("k1"),
        F.least(F.floor("h") + 2, F.col("n")).cast("bigint").alias("k2"),
        (F.col("h") - F.floor("h")).alias("frac"),
    )
    needed = targets.select(*group_cols, F.explode(F.array_distinct(F.array("k1", "k2"))).alias("_q_rank"))
    nd = needed.select(*[F.col(g).alias(f"_qn_{g}") for g in group_cols], F.col("_q_rank").alias("_qn_rank"))
    semi = [ranked[g].eqNullSafe(nd[f"_qn_{g}"]) for g in group_cols] + [ranked["_q_rank"] == nd["_qn_rank"]]
    picked = ranked.join(nd, reduce(lambda a, b: a & b, semi), "left_semi")
    t = targets.alias("t")
    lo = picked.alias("lo")
    hi = picked.alias("hi")
    cond_lo = [F.col(f"t.{g}").eqNullSafe(F.col(f"lo.{g}")) for g in group_cols] + [F.col("t.k1") == F.col("lo._q_rank")]
    cond_hi = [F.col(f"t.{g}").eqNullSafe(F.col(f"hi.{g}")) for g in group_cols] + [F.col("t.k2") == F.col("hi._q_rank")]
    joined = (
        t.join(lo, reduce(lambda a, b: a & b, cond_lo))
        .join(hi, reduce(lambda a, b: a & b, cond_hi))
        .select(*[F.col(f"t.{g}").alias(g) for g in group_cols], F.col("t.n").alias("n"), F.col("t.qi").alias("qi"),
                (F.col("lo._q_v") + F.col("t.frac") * (F.col("hi._q_v") - F.col("lo._q_v"))).alias("q"))
    )
    out = joined.groupBy(*group_cols, "n").pivot("qi", list(range(len(probs)))).agg(F.first("q"))
    return out.select(*group_cols, "n", *[F.col(str(i)).alias(name) for i, name in enumerate(names)])
