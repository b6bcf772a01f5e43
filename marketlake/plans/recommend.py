"""Next-item recommendation: a transition model, popularity, ranking, evaluation and selection.

The transition model counts n(a, d, b): how often item b follows item a exactly d steps later in a
user's history, for d up to L. Histories are cut into blocks that overlap by L events, so one user's
long history is spread over many tasks. A user's score for b
is the sum over d of (L - d + 1) x n(a_d, d, b), a_d being the user's d-th latest item. When
fewer than k items score, the most popular items fill the list with score 0.

This is a counting model fitted by Spark aggregations; any trained sequence model can instead be
applied on the executors with `score_windows`."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.genres import primary_genre
from marketlake.operators.numbering import number_rows
from marketlake.operators.topk import row_top_k
from marketlake.plans.interactions import dimension_consistency, load_ordinals, with_roles
from marketlake.plans.sequences import fit_id_encoding, prediction_windows
from marketlake.plans.workspace import lake_dir, materialize
from marketlake.sources.tables import read_table

DEFAULT_LAGS = 3
DEFAULT_K = 10
METRIC_KS = (1, 5, 10, 20)
#: Events of one user that are paired in one task.
HISTORY_BLOCK = 10_000


def transition_counts(ordinals: DataFrame, lags: int = DEFAULT_LAGS) -> DataFrame:
    """(item_id, lag, next_item_id, n) over all pairs of one user's events d <= lags apart. `seq_no` numbers
    each user's events without gaps."""
    size = max(HISTORY_BLOCK, lags)
    # The first events of a block also end the block before, where they only follow others.
    block, last = F.floor(F.col("seq_no") / size), F.floor(F.greatest(F.col("seq_no") - lags, F.lit(0)) / size)
    blocks = ordinals.select("user_id", "seq_no", "item_id", block.alias("own"), F.explode(
        F.when(block == last, F.array(block)).otherwise(F.array(block, last))).alias("block"))
    order = Window.partitionBy("user_id", "block").orderBy("seq_no")
    later = [F.struct(F.lit(lag).alias("lag"), F.lead("item_id", lag).over(order).alias("next_item_id")) for lag in range(1, lags + 1)]
    pairs = blocks.select("item_id", "own", "block", F.array(*later).alias("later")).where("own = block").select(
        "item_id", F.inline("later")).where("next_item_id IS NOT NULL")
    return pairs.groupBy("item_id", "lag", "next_item_id").agg(F.count(F.lit(1)).alias("n"))


def item_popularity(events: DataFrame) -> DataFrame:
    """(item_id, n_events, n_users, rank): rank 1 is the most used item, ties by item id."""
    per_item = events.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users")
    )
    ranked = number_rows(per_item, [F.col("n_events").desc(), F.col("item_id").asc()], out="rank", start=1)
    return ranked.select("item_id", "n_events", "n_users", "rank")


def history_tails(ordinals: DataFrame, lags: int = DEFAULT_LAGS) -> DataFrame:
    """(user_id, d, item_id): each user's d-th latest item for d = 1..lags (1 is the latest)."""
    last = ordinals.groupBy("user_id").agg(F.max("seq_no").alias("_last"))
    tail = ordinals.join(last, "user_id").where(F.col("seq_no") > F.col("_last") - lags)
    return tail.select("user_id", (F.col("_last") - F.col("seq_no") + 1).cast("int").alias("d"), "item_id")


def recommend(users: DataFrame, tails: DataFrame, counts: DataFrame, popularity: DataFrame,
              k: int = DEFAULT_K, lags: int = DEFAULT_LAGS, exclude: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, item_id, score): the k best items for each user in `users`.

    Items with a positive transition score come first (score descending, item id ascending),
    then the most popular remaining items with score 0. `exclude` holds (user_id, item_id) pairs
    that must not be recommended, such as items already seen. The fill depth per user is k plus
    that user's number of excluded items, which is always deep enough and never more."""
    recs = recommend_models(users, tails, counts, popularity, {"_": lags}, k, exclude)
    return recs.select("user_id", "rank", "item_id", "score")


def with_places(counts: DataFrame) -> DataFrame:
    """Transition counts with `place`: 1 for the most frequent successor of an item at that lag."""
    if "place" in counts.columns:
        return counts
    return counts.withColumn("place", F.row_number().over(
        Window.partitionBy("item_id", "lag").orderBy(F.col("n").desc(), F.col("next_item_id"))))


def _bits(number: str | Column) -> Column:
    """How many binary digits a number has. As a join key it leads to rows of about the right size."""
    return F.length(F.bin(number))


def _up_to(successors: DataFrame, recent: DataFrame) -> DataFrame:
    """The most frequent successors of the items in `recent`, as many as its column `depth` says. No others are read."""
    return recent.withColumn("bits", F.explode(F.sequence(F.lit(1), _bits("depth")))).join(
        successors.withColumn("bits", _bits("place")), ["a", "lag", "bits"]).where("place <= depth")


def _from(successors: DataFrame, recent: DataFrame) -> DataFrame:
    """The successors of the items in `recent` with a count of its column `least` or more. Far rarer ones are not read."""
    most = successors.where("place = 1").select("a", "lag", F.col("n").alias("most"))
    return recent.join(most, ["a", "lag"]).where("least <= most").withColumn(
        "bits", F.explode(F.sequence(_bits("least"), _bits("most")))).join(
        successors.withColumn("bits", _bits("n")), ["a", "lag", "bits"]).where("n >= least")


def recommend_models(users: DataFrame, tails: DataFrame, counts: DataFrame, popularity: DataFrame,
                     models: dict[str, int], k: int = DEFAULT_K,
                     exclude: DataFrame | None = None) -> DataFrame:
    """(model, user_id, rank, item_id, score): `recommend` for several history depths at once.

    `models` maps a model name to its number of lags L (0 ranks by popularity alone). Not every successor
    of a user's latest items is scored. The most frequent ones, k and as many as the user has excluded
    items, are summed up first. The k-th best of these sums is no more than the k-th best score, so each
    item of the list reaches it, and gets at least 1 / L of it from one of the latest items. Counts that
    `with_places` has prepared are used as they are, so a stored model is not ranked again."""
    spark = users.sparkSession
    asked = users.select("user_id").distinct()
    if exclude is None:
        asked = asked.withColumn("depth", F.lit(k))
    else:
        exclude = exclude.select("user_id", "item_id").distinct()
        seen = exclude.groupBy("user_id").agg(F.count("item_id").alias("n_seen"))
        asked = asked.join(seen, "user_id", "left").select(
            "user_id", (F.lit(k) + F.coalesce("n_seen", F.lit(0))).alias("depth"))

    def allowed(items: DataFrame) -> DataFrame:
        return items if exclude is None else items.join(exclude, ["user_id", "item_id"], "left_anti")

    def summed(contributions: DataFrame) -> DataFrame:
        """The score of each user's items in each model."""
        weights = {name: F.greatest(F.lit(int(lags)) - F.col("lag") + 1, F.lit(0)) for name, lags in models.items()}
        sums = contributions.groupBy("user_id", "item_id").agg(F.array(*[
            F.struct(F.lit(name).alias("model"), F.sum(weight * F.col("n")).cast("bigint").alias("score"))
            for name, weight in weights.items()]).alias("scores"))
        return sums.select("user_id", "item_id", F.inline("scores")).where("score > 0")

    recent = tails.select("user_id", F.col("d").alias("lag"), F.col("item_id").alias("a")).where(
        F.col("lag") <= max(models.values())).join(asked, "user_id")
    successors = with_places(counts).select(
        F.col("item_id").alias("a"), "lag", F.col("next_item_id").alias("item_id"), "n", "place")
    often = successors.where(F.col("place") <= k) if exclude is None else successors
    bounds = row_top_k(summed(allowed(_up_to(often, recent).select("user_id", "item_id", "lag", "n"))),
                       ["model", "user_id"], [F.col("score").desc()], k).where(F.col("rank") == k)
    bounds = materialize(spark, bounds.select("model", "user_id", F.col("score").alias("bound")), "score-bounds")

    places = [(name, int(lags), lag) for name, lags in models.items() for lag in range(1, lags + 1)]
    shares = F.array(*[F.struct(F.lit(name).alias("model"), F.lit(lag).alias("lag"), F.lit((lags - lag + 1) * lags).alias("share"))
                       for name, lags, lag in places]) if places else F.array().cast("array<struct<model:string,lag:int,share:int>>")
    least = asked.select("user_id", F.inline(shares)).join(bounds, ["model", "user_id"], "left").groupBy("user_id", "lag").agg(
        F.greatest(F.min(F.ceil(F.coalesce("bound", F.lit(0)) / F.col("share"))), F.lit(1)).alias("least"))
    likely = allowed(_from(successors, recent.join(least, ["user_id", "lag"])).select("user_id", "item_id").distinct())
    positive = materialize(spark, summed(likely.join(recent, "user_id").join(successors, ["a", "lag", "item_id"])), "scores")

    # A user with a bound has k scored items; only the others' lists are filled up.
    names = F.explode(F.array(*[F.lit(name) for name in models])).alias("model")
    unfilled = asked.select("user_id", "depth", names).join(bounds, ["model", "user_id"], "left_anti")
    top_items = popularity.select(F.col("rank").cast("bigint").alias("place"), "item_id")
    if exclude is None:
        top_items = F.broadcast(top_items.where(F.col("place") <= k))  # k rows
    fill = allowed(unfilled.select(
        "model", "user_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("depth").cast("bigint"))).alias("place")
    ).join(top_items, "place")).join(positive, ["model", "user_id", "item_id"], "left_anti")
    candidates = positive.select(
        "model", "user_id", "item_id", "score", F.lit(0).alias("_fill"), F.col("item_id").alias("_tie")
    ).unionByName(fill.select(
        "model", "user_id", "item_id", F.lit(0).cast("bigint").alias("score"), F.lit(1).alias("_fill"),
        F.col("place").alias("_tie")))
    top = row_top_k(candidates, ["model", "user_id"],
                    [F.col("_fill").asc(), F.col("score").desc(), F.col("_tie").asc()], k)
    return top.select("model", "user_id", "rank", "item_id", "score")


def with_catalog(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    return recs.join(catalog.select("item_id", "title", "genres"), "item_id", "left").select(
        "user_id", "rank", "item_id", "score", "title", "genres")


def next_item_recommendations(ordinals: DataFrame, catalog: DataFrame, k: int = DEFAULT_K,
                              lags: int = DEFAULT_LAGS) -> DataFrame:
    counts = materialize(ordinals.sparkSession, with_places(transition_counts(ordinals, lags)), "transitions")
    pop = item_popularity(ordinals)
    recs = recommend(ordinals.select("user_id"), history_tails(ordinals, lags), counts, pop, k, lags)
    return with_catalog(recs, catalog)


# External candidate models -------------------------------------------------------------------------

def candidate_top_k(scores: DataFrame, seen: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per (candidate, user): the k best-scored items the user has not seen. An item scored twice
    keeps its highest score; ties go to the smaller item id."""
    best = scores.where(F.col("score").isNotNull()).groupBy("candidate", "user_id", "item_id").agg(
        F.max("score").alias("score"))
    unseen = best.join(seen.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti")
    top = row_top_k(unseen, ["candidate", "user_id"], [F.col("score").desc(), F.col("item_id").asc()], k)
    return top.select("candidate", "user_id", "rank", "item_id", "score")


def ranking_metrics(lists: DataFrame, truth: DataFrame, users: DataFrame, ks: Sequence[int] = METRIC_KS,
                    group: str = "candidate", candidates: DataFrame | None = None) -> DataFrame:
    """Mean recall, MAP and NDCG at each k over `users`, per value of `group`.

    lists: (group, user_id, rank, item_id); truth: (user_id, item_id). A user with no list for a
    group scores 0, so sums over listed users are divided by the number of evaluated users."""
    g = truth.select("user_id", "item_id").distinct()
    sizes = g.groupBy("user_id").agg(F.count(F.lit(1)).alias("g_size")).join(users.select("user_id").distinct(), "user_id")
    n_users = sizes.agg(F.count(F.lit(1)).alias("n_users")).withColumn("_one", F.lit(1))
    listed = lists.join(sizes, "user_id").join(g.withColumn("hit", F.lit(1)), ["user_id", "item_id"], "left")
    listed = listed.withColumn("hit", F.coalesce("hit", F.lit(0)))
    w = Window.partitionBy(group, "user_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    listed = listed.withColumn("cum_hits", F.sum("hit").over(w))
    kk = listed.select("*", F.explode(F.array(*[F.lit(x) for x in ks])).alias("k")).where(F.col("rank") <= F.col("k"))
    per_user = kk.groupBy(group, "user_id", "k", "g_size").agg(
        F.sum("hit").alias("hits"),
        F.sum(F.col("hit") * F.col("cum_hits") / F.col("rank")).alias("ap_sum"),
        F.sum(F.col("hit") / F.log2(F.col("rank") + 1)).alias("dcg"),
    )
    m = F.least(F.col("k"), F.col("g_size"))
    ideal = F.aggregate(F.sequence(F.lit(1), m), F.lit(0.0), lambda acc, i: acc + 1.0 / F.log2(i + 1))
    metrics = per_user.select(
        group, "k",
        (F.col("hits") / F.col("g_size")).alias("recall"),
        (F.col("ap_sum") / m).alias("map"),
        (F.col("dcg") / ideal).alias("ndcg"),
    )
    groups = (lists if candidates is None else candidates).select(group).distinct()
    grid = groups.select(group, F.explode(F.array(*[F.lit(x) for x in ks])).alias("k"))
    sums = metrics.groupBy(group, "k").agg(
        F.sum("recall").alias("recall"), F.sum("map").alias("map"), F.sum("ndcg").alias("ndcg"))
    full = grid.join(sums, [group, "k"], "left").withColumn("_one", F.lit(1)).join(n_users, "_one")
    stacked = full.select(
        group, F.col("k").cast("int").alias("k"),
        F.explode(F.array(
            F.struct(F.lit("recall").alias("metric"), F.col("recall").alias("v")),
            F.struct(F.lit("map").alias("metric"), F.col("map").alias("v")),
            F.struct(F.lit("ndcg").alias("metric"), F.col("ndcg").alias("v")),
        )).alias("m"), "n_users",
    )
    return stacked.select(
        group, F.col("m.metric").alias("metric"), "k",
        F.when(F.col("n_users") > 0, F.coalesce(F.col("m.v"), F.lit(0.0)) / F.col("n_users")).otherwise(F.lit(0.0)).alias("value"),
    )


def _scored_users(scores: DataFrame, roles: DataFrame, role: str) -> DataFrame:
    return scores.select("user_id").distinct().join(roles.where(F.col("role") == role).select("user_id"), "user_id", "left_semi")


def evaluate_candidates(scores: DataFrame, roles: DataFrame, ks: Sequence[int] = METRIC_KS) -> DataFrame:
    """Test-set metrics of externally scored candidates: truth is each user's last event; items
    seen in training or validation are removed before ranking."""
    seen = roles.where(F.col("role").isin("train", "validation"))
    lists = candidate_top_k(scores, seen, max(ks))
    truth = roles.where(F.col("role") == "test").select("user_id", "item_id")
    return ranking_metrics(lists, truth, _scored_users(scores, roles, "test"), ks, candidates=scores)


def best_candidate(scores: DataFrame, roles: DataFrame, k: int = 10) -> DataFrame:
    """The candidate with the highest validation recall@k (ties to the smallest name)."""
    seen = roles.where(F.col("role") == "train")
    lists = candidate_top_k(scores, seen, k)
    truth = roles.where(F.col("role") == "validation").select("user_id", "item_id")
    metrics = ranking_metrics(lists, truth, _scored_users(scores, roles, "validation"), [k])
    recall = metrics.where(F.col("metric") == "recall").select("candidate", F.col("value").alias(f"recall_at_{k}"))
    return recall.orderBy(F.col(f"recall_at_{k}").desc(), F.col("candidate").asc()).limit(1)


# Training and selection of the counting models -----------------------------------------------------

CANDIDATE_LAGS = {"transitions_l1": 1, "transitions_l2": 2, "transitions_l3": 3, "popularity": 0}


def _models_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{lake_dir(spark, data_dir)}/models/recommender"


def _append_run_log(spark: SparkSession, root: str, rows: list[tuple]) -> None:
    schema = "experiment string, run_id string, kind string, key string, value string"
    log = spark.createDataFrame(rows, schema).withColumn("logged_at", F.current_timestamp())
    log.write.mode("append").parquet(f"{root}/runs")


def train_and_select(spark: SparkSession, interactions: DataFrame, members: DataFrame, catalog: DataFrame,
                     models_root: str, ks: Sequence[int] = METRIC_KS, k_select: int = 10,
                     candidates: dict[str, int] | None = None, experiment: str = "next_item") -> DataFrame:
    """Split histories, encode ids, fit candidate models on training events, keep the best by
    validation recall@k_select, then report its test metrics. The chosen model's tables (counts,
    popularity, id mapping) are saved and every candidate's validation metric is logged."""
    from marketlake.plans.interactions import interaction_ordinal, usable_events

    candidates = candidates or CANDIDATE_LAGS
    run_id = uuid.uuid4().hex[:12]
    issues = dimension_consistency(interactions, members, catalog).groupBy("column").agg(F.sum("n_rows").alias("n"))
    log_rows = [(experiment, run_id, "check", f"missing_{r['column']}", str(r["n"])) for r in issues.collect()]
    events = usable_events(interactions, catalog)
    model_dir = f"{models_root}/{run_id}"
    # The split is written once: every later step reads it instead of renumbering the histories.
    with_roles(interaction_ordinal(events)).write.mode("overwrite").parquet(f"{model_dir}/roles")
    roles = spark.read.parquet(f"{model_dir}/roles")
    mapping = fit_id_encoding(roles)
    train = roles.where(F.col("role") == "train")
    train_hist = train.select("user_id", "seq_no", "item_id")
    max_lag = max(candidates.values()) or 1
    counts = materialize(spark, with_places(transition_counts(train_hist, max_lag)), "transitions")
    pop = materialize(spark, item_popularity(train_hist), "popularity")
    val_users = roles.where(F.col("role") == "validation").select("user_id")
    val_truth = roles.where(F.col("role") == "validation").select("user_id", "item_id")
    val_tails = history_tails(train_hist, max_lag)
    seen_train = train.select("user_id", "item_id")
    recs = recommend_models(val_users, val_tails, counts, pop, candidates, k_select, exclude=seen_train)
    recs = materialize(spark, recs, "validation-lists")
    m = ranking_metrics(recs, val_truth, val_users, [k_select], group="model")
    found = {r["model"]: float(r["value"]) for r in m.where(F.col("metric") == "recall").collect()}
    scores = {name: found.get(name, 0.0) for name in candidates}
    for name in candidates:
        log_rows.append((experiment, run_id, "validation", f"{name}.recall@{k_select}", repr(scores[name])))
    chosen = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    lags = candidates[chosen]
    history = roles.where(F.col("role") != "test").select("user_id", "seq_no", "item_id")
    test_users = roles.where(F.col("role") == "test").select("user_id")
    test_truth = roles.where(F.col("role") == "test").select("user_id", "item_id")
    seen = roles.where(F.col("role") != "test").select("user_id", "item_id")
    recs = recommend(test_users, history_tails(history, max(lags, 1)), counts, pop, max(ks), lags, exclude=seen)
    recs = materialize(spark, recs.withColumn("model", F.lit(chosen)), "test-lists")
    metrics = ranking_metrics(recs, test_truth, test_users, ks, group="model")
    metrics = materialize(spark, metrics.select("metric", "k", "value"), "test-metrics")
    counts.where(F.col("lag") <= max(lags, 1)).drop("place").write.mode("overwrite").parquet(f"{model_dir}/transitions")
    pop.write.mode("overwrite").parquet(f"{model_dir}/popularity")
    mapping.write.mode("overwrite").parquet(f"{model_dir}/id_mapping")
    log_rows += [(experiment, run_id, "param", "model", chosen), (experiment, run_id, "param", "lags", str(lags)),
                 (experiment, run_id, "artifact", "model_dir", model_dir)]
    log_rows += [(experiment, run_id, "test", f"{r['metric']}@{r['k']}", repr(r["value"])) for r in metrics.collect()]
    _append_run_log(spark, models_root, log_rows)
    return metrics


# Applying a supplied sequence model on the executors -------------------------------------------------

def score_windows(windows: DataFrame, model_factory: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]],
                  k: int = DEFAULT_K, exclude_seen: bool = True) -> DataFrame:
    """Top-k item codes per user from a batch scorer applied to padded windows.

    `model_factory` is called once per task and returns `score(windows, mask) -> (batch, n_codes)`
    scores. Batches arrive as Arrow record batches; seen codes are removed and the top k kept
    inside the task, so only k rows per user leave it."""
    schema = T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("rank", T.IntegerType()),
        T.StructField("code", T.LongType()), T.StructField("score", T.DoubleType()),
    ])

    def run(batches):
        score = model_factory()
        for pdf in batches:
            if pdf.empty:
                continue
            win = np.stack(pdf["window"].to_numpy()).astype(np.int64)
            mask = np.stack(pdf["mask"].to_numpy()).astype(bool)
            s = np.asarray(score(win, mask), dtype=np.float64).copy()
            if exclude_seen:
                rows, cols = np.nonzero(mask)
                s[rows, win[rows, cols]] = -np.inf
            kk = min(k, s.shape[1])
            # The kk-th largest score per row; everything above it is kept, and ties at it are
            # taken in code order, so equal scores never depend on the partition algorithm.
            kth = np.partition(s, s.shape[1] - kk, axis=1)[:, s.shape[1] - kk]
            out_users, out_rank, out_code, out_score = [], [], [], []
            for i, uid in enumerate(pdf["user_id"].to_numpy()):
                above = np.flatnonzero(s[i] > kth[i])
                ties = np.flatnonzero(s[i] == kth[i])[: kk - len(above)]
                cand = np.concatenate([above, ties])
                order = np.lexsort((cand, -s[i, cand]))
                best = cand[order]
                best = best[np.isfinite(s[i, best])]
                out_users.extend([uid] * len(best))
                out_rank.extend(range(1, len(best) + 1))
                out_code.extend(best.tolist())
                out_score.extend(s[i, best].tolist())
            yield pd.DataFrame({"user_id": np.asarray(out_users, dtype=np.int64),
                                "rank": np.asarray(out_rank, dtype=np.int32),
                                "code": np.asarray(out_code, dtype=np.int64),
                                "score": np.asarray(out_score, dtype=np.float64)})

    return windows.select("user_id", "window", "mask").mapInPandas(run, schema)


def score_last_items(ordinals: DataFrame, k: int = DEFAULT_K, max_len: int = 100) -> DataFrame:
    """Top-k items per user by how often they directly follow the user's last item, without those among
    the user's last `max_len`. Equal counts, also of zero, come in item order.

    No more than `max_len` items are left out, so the first k + max_len successors of an item are
    enough for every user, and the model is one bounded row per item."""
    successors = row_top_k(transition_counts(ordinals, 1), ["item_id"], [F.desc("n"), F.asc("next_item_id")], k + max_len)
    successors = successors.groupBy(F.col("item_id").alias("last")).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("rank", F.col("next_item_id").alias("item_id"), F.col("n").cast("double").alias("score")))),
        lambda s: F.struct(s["item_id"].alias("item_id"), s["score"].alias("score"))).alias("successors"))
    users = history_tails(ordinals, max_len).groupBy("user_id").agg(
        F.max(F.when(F.col("d") == 1, F.col("item_id"))).alias("last"), F.collect_set("item_id").alias("seen"))
    # Up to max_len of these are seen and up to k have a score, which leaves k to fill a list.
    first = ordinals.select("item_id").distinct().orderBy("item_id").limit(2 * k + max_len).agg(
        F.sort_array(F.collect_list("item_id")).alias("first"))
    scored = F.slice(F.filter(F.coalesce("successors", F.array().cast("array<struct<item_id:bigint,score:double>>")),
                              lambda s: ~F.array_contains("seen", s["item_id"])), 1, k)
    fill = F.transform(F.array_except(F.array_except("first", "seen"), F.col("scored.item_id")),
                       lambda i: F.struct(i.alias("item_id"), F.lit(0.0).alias("score")))
    return users.join(successors, "last", "left").crossJoin(F.broadcast(first)).withColumn("scored", scored).select(
        "user_id", F.posexplode(F.slice(F.concat("scored", fill), 1, k)).alias("place", "item")).select(
        "user_id", (F.col("place") + 1).alias("rank"), "item.item_id", "item.score")


def sequence_model_scoring(ordinals: DataFrame, k: int = DEFAULT_K, max_len: int = 100,
                           model_factory=None) -> DataFrame:
    """Top-k items per user from the user's latest `max_len` events: by a batch scorer applied to padded
    windows, or without one by transition counts."""
    if model_factory is None:
        return score_last_items(ordinals, k, max_len)
    mapping = fit_id_encoding(ordinals)
    scored = score_windows(prediction_windows(ordinals, mapping, max_len), model_factory, k)
    items = mapping.where(F.col("kind") == "item").select(F.col("code"), F.col("raw_id").alias("item_id"))
    return scored.join(items, "code").select("user_id", "rank", "item_id", "score")


# Entry points over a data directory -------------------------------------------------------------

def item_transition_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ordinals = load_ordinals(spark, data_dir)
    counts = transition_counts(ordinals)
    model_dir = f"{_models_dir(spark, data_dir)}/transitions-{uuid.uuid4().hex[:12]}"
    counts.write.mode("overwrite").parquet(f"{model_dir}/transitions")
    fit_id_encoding(ordinals).write.mode("overwrite").parquet(f"{model_dir}/id_mapping")
    return spark.read.parquet(f"{model_dir}/transitions")


def item_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_popularity(load_ordinals(spark, data_dir))


def next_item_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_item_recommendations(load_ordinals(spark, data_dir), read_table(spark, data_dir, "catalog"))


def _roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_roles(load_ordinals(spark, data_dir))


def candidate_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    roles = _roles(spark, data_dir)
    seen = roles.where(F.col("role").isin("train", "validation"))
    return candidate_top_k(read_table(spark, data_dir, "external_scores"), seen, DEFAULT_K)


def ranking_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_candidates(read_table(spark, data_dir, "external_scores"), _roles(spark, data_dir))


def best_candidate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    best = best_candidate(read_table(spark, data_dir, "external_scores"), _roles(spark, data_dir))
    root = _models_dir(spark, data_dir)
    path = f"{root}/selections/{uuid.uuid4().hex[:12]}"
    best.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recommender_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_select(
        spark, read_table(spark, data_dir, "interactions"), read_table(spark, data_dir, "members"),
        read_table(spark, data_dir, "catalog"), _models_dir(spark, data_dir))


def sequence_model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence_model_scoring(load_ordinals(spark, data_dir))


def primary_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_table(spark, data_dir, "catalog", ["item_id", "genres"])
    return catalog.select("item_id", primary_genre("genres").alias("primary_genre"))


# Reference SQL (DuckDB dialect) ------------------------------------------------------------------

from marketlake.plans.interactions import INTERACTION_ORDINAL_SQL, TRAIN_VAL_TEST_SPLIT_SQL, USABLE_EVENTS_SQL

ITEM_TRANSITION_COUNTS_SQL = f"""
WITH o AS ({INTERACTION_ORDINAL_SQL})
SELECT a.item_id, CAST(d.lag AS INTEGER) AS lag, b.item_id AS next_item_id, count(*) AS n
FROM o a CROSS JOIN (SELECT unnest(range(1, 4)) AS lag) d
JOIN o b ON b.user_id = a.user_id AND b.seq_no = a.seq_no + d.lag
GROUP BY ALL
"""

ITEM_POPULARITY_SQL = f"""
SELECT item_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       row_number() OVER (ORDER BY count(*) DESC, item_id) AS rank
FROM ({USABLE_EVENTS_SQL}) u GROUP BY item_id
"""

NEXT_ITEM_RECOMMENDATIONS_SQL = f"""
WITH o AS ({INTERACTION_ORDINAL_SQL}),
c AS ({ITEM_TRANSITION_COUNTS_SQL}),
pop AS ({ITEM_POPULARITY_SQL}),
last AS (SELECT user_id, max(seq_no) AS last FROM o GROUP BY user_id),
tail AS (SELECT o.user_id, last.last - o.seq_no + 1 AS d, o.item_id FROM o JOIN last USING (user_id)
         WHERE o.seq_no > last.last - 3),
sc AS (SELECT t.user_id, c.next_item_id AS item_id, CAST(sum((3 - t.d + 1) * c.n) AS BIGINT) AS score
       FROM tail t JOIN c ON c.item_id = t.item_id AND c.lag = t.d GROUP BY ALL),
fill AS (SELECT l.user_id, p.item_id, CAST(0 AS BIGINT) AS score, 1 AS f, p.rank AS tie
         FROM last l CROSS JOIN pop p
         WHERE p.rank <= 10 AND NOT EXISTS (SELECT 1 FROM sc WHERE sc.user_id = l.user_id AND sc.item_id = p.item_id)),
cand AS (SELECT user_id, item_id, score, 0 AS f, item_id AS tie FROM sc WHERE score > 0 UNION ALL SELECT * FROM fill),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY f, score DESC, tie) AS rank FROM cand)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.item_id, r.score, cat.title, cat.genres
FROM r LEFT JOIN catalog cat USING (item_id) WHERE r.rank <= 10
"""


def _lists_sql(seen_roles: str, k: int) -> str:
    return f"""
roles AS ({TRAIN_VAL_TEST_SPLIT_SQL}),
seen AS (SELECT DISTINCT user_id, item_id FROM roles WHERE role IN ({seen_roles})),
best AS (SELECT candidate, user_id, item_id, max(score) AS score FROM external_scores
         WHERE score IS NOT NULL GROUP BY ALL),
unseen AS (SELECT * FROM best b WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = b.user_id AND s.item_id = b.item_id)),
lists AS (SELECT candidate, user_id, item_id, score,
                 row_number() OVER (PARTITION BY candidate, user_id ORDER BY score DESC, item_id) AS rank
          FROM unseen QUALIFY rank <= {k})"""


CANDIDATE_TOP_K_SQL = f"""
WITH {_lists_sql("'train', 'validation'", 10)}
SELECT candidate, user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM lists
"""


def _metrics_sql(seen_roles: str, truth_role: str, ks: str, kmax: int) -> str:
    return f"""
WITH {_lists_sql(seen_roles, kmax)},
truth AS (SELECT DISTINCT user_id, item_id FROM roles WHERE role = '{truth_role}'),
gs AS (SELECT user_id, count(*) AS g FROM truth GROUP BY user_id),
users AS (SELECT DISTINCT e.user_id FROM external_scores e JOIN gs USING (user_id)),
nu AS (SELECT count(*) AS n FROM users),
hits AS (SELECT l.candidate, l.user_id, l.rank, gs.g, CASE WHEN t.item_id IS NULL THEN 0 ELSE 1 END AS hit
         FROM lists l JOIN gs USING (user_id) LEFT JOIN truth t ON t.user_id = l.user_id AND t.item_id = l.item_id),
cum AS (SELECT *, sum(hit) OVER (PARTITION BY candidate, user_id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS ch FROM hits),
ks AS (SELECT unnest([{ks}]) AS k),
pu AS (SELECT candidate, user_id, k, g, sum(hit) AS hits, sum(hit * ch / rank) AS ap, sum(hit / log2(rank + 1)) AS dcg
       FROM cum JOIN ks ON rank <= k GROUP BY ALL),
m AS (SELECT candidate, k, sum(hits / g) AS recall, sum(ap / least(k, g)) AS map,
             sum(dcg / list_sum(list_transform(range(1, least(k, g) + 1), lambda i: 1 / log2(i + 1)))) AS ndcg
      FROM pu GROUP BY ALL),
grid AS (SELECT DISTINCT candidate, k FROM lists CROSS JOIN ks),
allm AS (SELECT grid.candidate, grid.k, coalesce(m.recall, 0) / nu.n AS recall, coalesce(m.map, 0) / nu.n AS map,
                coalesce(m.ndcg, 0) / nu.n AS ndcg
         FROM grid CROSS JOIN nu LEFT JOIN m ON m.candidate = grid.candidate AND m.k = grid.k)"""


RANKING_METRICS_SQL = _metrics_sql("'train', 'validation'", "test", "1, 5, 10, 20", 20) + """
SELECT candidate, 'recall' AS metric, CAST(k AS INTEGER) AS k, recall AS value FROM allm
UNION ALL SELECT candidate, 'map', CAST(k AS INTEGER), map FROM allm
UNION ALL SELECT candidate, 'ndcg', CAST(k AS INTEGER), ndcg FROM allm
"""

BEST_CANDIDATE_SQL = _metrics_sql("'train'", "validation", "10", 10) + """
SELECT candidate, recall AS recall_at_10 FROM allm ORDER BY recall DESC, candidate LIMIT 1
"""

PRIMARY_GENRE_SQL = """
SELECT item_id, CASE WHEN genres IS NULL THEN NULL ELSE split_part(genres, '|', 1) END AS primary_genre FROM catalog
"""
