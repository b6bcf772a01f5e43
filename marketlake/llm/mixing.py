"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate that brings its share of the text to its target weight.
Each document then draws how often it appears from a Poisson distribution with that mean, by
inverting the distribution at a number hashed from the seed and the document. Documents are
drawn independently of each other, so no task needs to see a whole source, and a rerun after a
lost executor draws the same copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.plans.workspace import materialize
from marketlake.sources.tables import read_table


def poisson_cdf(rate: float) -> tuple[int, np.ndarray]:
    """(first, P(X <= first), P(X <= first + 1), ...) over the range that holds all but about
    1e-16 of the distribution."""
    spread = 9 * math.sqrt(rate) + 25
    first, last = max(0, int(rate - spread)), int(rate + spread)
    log_rate = math.log(rate) if rate > 0 else -math.inf
    pmf = [math.exp((k * log_rate if k else 0.0) - rate - math.lgamma(k + 1)) for k in range(first, last + 1)]
    return first, np.cumsum(pmf)


_CDF_TYPE = T.StructType().add("first", T.IntegerType()).add("cdf", T.ArrayType(T.DoubleType()))


@F.pandas_udf(_CDF_TYPE)
def _cdf_table(rates: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in rates:
        tables = [poisson_cdf(r) for r in batch]
        yield pd.DataFrame({"first": [t[0] for t in tables], "cdf": [t[1] for t in tables]})


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                 source_col: str = "source", text_col: str = "text") -> DataFrame:
    """`mix_source` and `rate`: the mean number of copies of each document of a source.

    Shares are measured in characters, one more for each document, so that a source of empty texts
    has a size too. The mix is as large as the input. Without `weights` all sources weigh the same;
    with them, a source that has none gets 0. Null counts as a source of its own."""
    sizes = docs.groupBy(F.col(source_col).alias("mix_source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "w_source string, weight double")
        sizes = sizes.join(given, sizes["mix_source"].eqNullSafe(given["w_source"]), "left").select(
            "mix_source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return sizes.join(total).select(  # one row
        "mix_source",
        F.coalesce(F.try_divide(F.col("weight") * F.col("all_size"), F.col("all_weight") * F.col("size")),
                   F.lit(0.0)).alias("rate"))


def _uniform(seed: int, *cols) -> F.Column:
    """A number in [0, 1) hashed from the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) * F.lit(2.0 ** -53)


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = 7,
                source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                copy_col: str | None = "copy_no") -> DataFrame:
    """The documents, each repeated (or left out) to bring the sources to their target weights, in a
    globally shuffled order. `copy_no` counts the copies of a document from 1; a column of `docs`
    of that name is replaced; None leaves it out.

    Rows that are equal in id and text draw the same number of copies. An empty table gives an
    empty mix, and empty and null texts are drawn like others."""
    spark = docs.sparkSession
    # A row for each source, written so that Spark knows its size when it plans the join.
    rates = materialize(spark, source_rates(docs, weights, source_col, text_col)
                        .withColumn("draw", _cdf_table("rate")), "source-rates")
    kept = [c for c in docs.columns if c != copy_col]
    row = F.col("row")  # in a column of its own, the input can have any names
    drawn = docs.select(F.struct(*kept).alias("row")).join(rates, row[source_col].eqNullSafe(F.col("mix_source"))).withColumn(
        "_u", _uniform(seed, row[id_col], row[text_col]))
    copies = F.col("draw.first") + F.size(F.filter("draw.cdf", lambda p: p <= F.col("_u")))
    out = drawn.withColumn("_n", copies).where("_n > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    out = out.withColumn("_place", F.xxhash64(F.lit(seed + 1), row[id_col], row[text_col], "_copy"))
    columns = [*[row[c].alias(c) for c in kept], *([F.col("_copy").alias(copy_col)] if copy_col else [])]
    return out.repartition("_place").sortWithinPartitions("_place").select(*columns)


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that every source holds the same share of the text."""
    return mix_sources(read_table(spark, data_dir, "documents"))
