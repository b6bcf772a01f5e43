"""A text quality classifier made of few readable rules.

Small decision trees are grown on statistics of labelled texts. Each path from a root to a node is a
rule, a conjunction such as "many capitals and few distinct words". A logistic regression with an L1
penalty then gives most rules no weight at all. What remains is compiled into one Spark column
expression, so scoring runs inside the scan of the documents without Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.workspace import materialize
from marketlake.sources.tables import read_table

Condition = tuple[str, str, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name. Null counts as empty; a text without words has zeros."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n = F.greatest(F.size(words), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / n
    return {
        "log_words": F.log1p(F.size(words).cast("double")),
        "word_length": F.length(text) / n,
        "distinct_words": F.size(F.array_distinct(words)) / n,
        "capital_words": share(r"\p{Lu}{2,}"),
        "symbol_runs": share(r"[^\p{L}\p{N}\s.,;:'\"()-]+"),
        "digit_runs": share(r"[0-9]+"),
        "sentence_ends": share(r"[.!?](?=\s|$)"),
        "lines": share(r"\n"),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a rule holds when all its (statistic, "<=" or ">", threshold) hold."""

    rules: tuple[tuple[Condition, ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """The estimated probability of label 1, from columns named as the statistics."""
        total = reduce(lambda a, b: a + b, (
            F.when(rule_column(r), F.lit(w)).otherwise(F.lit(0.0)) for r, w in zip(self.rules, self.weights)
        ), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def rule_column(rule: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b, (
        F.col(name) <= value if op == "<=" else F.col(name) > value for name, op, value in rule))


def tree_rules(tree_text: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """The conjunctions on all paths of the trees in a model's `toDebugString`, where a line's
    indentation tells its depth."""
    rules: set[tuple[Condition, ...]] = set()
    path: list[tuple[int, Condition]] = []
    for line in tree_text.splitlines():
        if m := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(m[2])], m[3], float(m[4])))]
            rules.add(tuple(sorted({c for _, c in path})))
    return rules


def fit_rules(labelled: DataFrame, names: list[str], label_col: str = "label", max_rows: int = 50_000,
              trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Rules and weights learned from the statistics `names` and the 0/1 labels of `labelled`.

    At most `max_rows` rows are used, chosen by a hash of their statistics; this bounds the time to
    fit, and the rules are applied to all data. Rows with a null label are left out. With one
    class only, or no rows, there are no rules and the score is the smoothed share of label 1."""
    rows = labelled.select(*names, F.col(label_col).cast("double").alias("y")).dropna()
    rows = materialize(labelled.sparkSession, rows.orderBy(F.xxhash64(*names, F.lit(seed))).limit(max_rows), "quality-sample")
    n, positive = rows.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    if positive in (0, n):
        odds = (positive + 1) / (n - positive + 1)
        return RuleEnsemble((), (), _log(odds))
    data = VectorAssembler(inputCols=names, outputCol="x").transform(rows).select("x", "y", *names).cache()
    forest = RandomForestClassifier(featuresCol="x", labelCol="y", numTrees=trees, maxDepth=depth, seed=seed)
    boosted = GBTClassifier(featuresCol="x", labelCol="y", maxIter=4, maxDepth=depth, seed=seed)
    found = set().union(*(tree_rules(m.fit(data).toDebugString, names) for m in (forest, boosted)))
    rules = sorted(found)
    if not rules:
        data.unpersist()
        return RuleEnsemble((), (), _log(positive / (n - positive)))
    flags = data.select("y", *[rule_column(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    flags = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="x").transform(flags)
    lasso = LogisticRegression(featuresCol="x", labelCol="y", elasticNetParam=1.0, regParam=penalty,
                               standardization=False, maxIter=60).fit(flags.select("x", "y"))
    data.unpersist()
    used = [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return RuleEnsemble(tuple(r for r, _ in used), tuple(w for _, w in used), float(lasso.intercept))


def _log(x: float) -> float:
    from math import log

    return log(x)


def in_holdout(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never used to learn."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """`id_col`, `held_out`, `score` (0 to 1) and `predicted` (1 from `threshold` on) for every row of
    `docs`, learned from those rows of `labels` that are not held out.

    Only the text's statistics enter the score. Null and empty texts are scored like any text, from
    statistics of 0. Rows with a null id are scored too, but teach nothing."""
    statistics = text_statistics(F.col(text_col))
    names = list(statistics)
    # Each text is read once; learning and scoring need only its statistics.
    measured = materialize(docs.sparkSession, docs.select(
        F.col(id_col), *[c.cast("double").alias(n) for n, c in statistics.items()]), "text-statistics")
    known = labels.select(F.col(id_col), F.col(label_col).alias("label")).where(~in_holdout(F.col(id_col))).dropna()
    model = fit_rules(measured.join(known, id_col), names)
    score = model.score()
    return measured.select(id_col, in_holdout(F.col(id_col)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id",
              text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """The rows of `docs` that the classifier scores at `threshold` or more, with the same columns."""
    statistics = text_statistics(F.col(text_col))
    names = list(statistics)
    known = labels.select(F.col(id_col).alias("l_id"), F.col(label_col).alias("label")).where(
        ~in_holdout(F.col("l_id"))).dropna()
    columns = [c.cast("double").alias(n) for n, c in statistics.items()]
    # Statistics are taken before the join, so no text is shuffled.
    measured = docs.select(F.col(id_col).alias("d_id"), *columns)
    model = fit_rules(measured.join(known, F.col("d_id") == F.col("l_id")), names)
    packed = docs.select(F.struct(*docs.columns).alias("doc"), *columns)
    return packed.where(model.score() >= threshold).select("doc.*")


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return classify(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "labels"))
