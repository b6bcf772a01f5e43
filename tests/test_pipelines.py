"""End-to-end jobs whose output is not fixed by SQL: the sales model, recommender training,
sequence-model scoring, seeded batches, approximate counts, the report suite and the lake
refresh. Each is checked by its laws, a round trip or a plain recomputation."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from marketlake.functions.dates import is_valid_mdy
from marketlake.plans import interactions, medallion, recommend, sales_model, sales_reports, sequences, workspace
from marketlake.plans.workspace import lake_dir
from marketlake.sources import lake
from marketlake.sources.tables import read_sales, read_table


def _rows(df):
    """Rows as sorted tuples; floats rounded so that summation order does not matter."""
    def norm(v):
        return round(v, 6) if isinstance(v, float) else v
    rows = [tuple(norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def gold(spark, data_dir):
    rows = sales_model.positive_gold(sales_model.load_gold(spark, data_dir)[0]).persist()
    yield rows
    rows.unpersist()


def test_sales_split_is_repeatable_and_near_twenty_percent(gold):
    a = {tuple(r[:4]): r.split for r in sales_model.split(gold).collect()}
    b = {tuple(r[:4]): r.split for r in sales_model.split(gold.repartition(5)).collect()}
    assert a == b and len(a) == gold.count()
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= 0.05


def test_regression_metrics_agree_with_mllib(spark):
    rows = [(float(i), float(i) + ((-1) ** i) * (i % 7)) for i in range(200)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    got = sales_model.regression_metrics(df).first()
    assert math.isclose(got.rmse, RegressionEvaluator(metricName="rmse").evaluate(df), rel_tol=1e-9)
    assert math.isclose(got.r2, RegressionEvaluator(metricName="r2").evaluate(df), rel_tol=1e-9)


def test_training_saves_a_model_that_scores_the_same(spark, data_dir, gold):
    summary = sales_model.sales_forecast_training_job(spark, data_dir).first()
    assert summary.n_train + summary.n_test == gold.count()
    assert summary.rmse >= 0 and summary.r2 <= 1
    assert (summary.num_trees, summary.max_depth) == (100, 5)

    registry = f"{lake_dir(spark, data_dir)}/models"
    path = sales_model.latest_model_path(spark, registry)
    runs = spark.read.parquet(f"{registry}/runs").where(F.col("value") == path)
    run_id = runs.first().run_id
    logged = {(r.kind, r.key) for r in spark.read.parquet(f"{registry}/runs").where(F.col("run_id") == run_id).collect()}
    assert {("param", "num_trees"), ("param", "max_depth"), ("metric", "rmse"), ("metric", "r2"),
            ("data", "gold_path"), ("artifact", "model_path")} <= logged

    first = {tuple(r[:4]): r.prediction for r in sales_model.sales_model_scoring_job(spark, data_dir).collect()}
    second = {tuple(r[:4]): r.prediction for r in sales_model.score(PipelineModel.load(path), gold, skip_unseen=True).collect()}
    assert first == second and len(first) > 0


def test_scoring_an_unseen_region_fails_unless_skipped(spark, data_dir, gold):
    path = sales_model.latest_model_path(spark, f"{lake_dir(spark, data_dir)}/models")
    if path is None:
        sales_model.sales_forecast_training_job(spark, data_dir)
        path = sales_model.latest_model_path(spark, f"{lake_dir(spark, data_dir)}/models")
    model = PipelineModel.load(path)
    # A made-up region that no export contains.
    odd_row = gold.limit(1).withColumn("region", F.lit("Nowhere Region"))
    with pytest.raises(PySparkException):
        sales_model.score(model, odd_row).collect()
    assert sales_model.score(model, odd_row, skip_unseen=True).count() == 0


def test_recommender_training_reports_bounded_metrics(spark, data_dir):
    rows = recommend.recommender_training_job(spark, data_dir).collect()
    got = {(r.metric, r.k): r.value for r in rows}
    assert set(got) == {(m, k) for m in ("recall", "map", "ndcg") for k in (1, 5, 10, 20)}
    assert all(0.0 <= v <= 1.0 for v in got.values())
    recalls = [got[("recall", k)] for k in (1, 5, 10, 20)]
    assert recalls == sorted(recalls)
    runs = spark.read.parquet(f"{lake_dir(spark, data_dir)}/models/recommender/runs")
    assert runs.where("kind = 'validation'").select("key").distinct().count() == len(recommend.CANDIDATE_LAGS)


def test_scoring_several_models_at_once_matches_one_at_a_time(spark, data_dir):
    ordinals = interactions.load_ordinals(spark, data_dir)
    roles = interactions.with_roles(ordinals)
    train = roles.where("role = 'train'").select("user_id", "seq_no", "item_id")
    users = roles.where("role = 'validation'").select("user_id")
    counts = recommend.transition_counts(train, 3)
    pop = recommend.item_popularity(train)
    tails = recommend.history_tails(train, 3)
    seen = train.select("user_id", "item_id")
    models = {"l1": 1, "l3": 3, "pop": 0}
    together = recommend.recommend_models(users, tails, counts, pop, models, 5, exclude=seen)
    for name, lags in models.items():
        alone = recommend.recommend(users, tails, counts, pop, 5, lags, exclude=seen)
        assert _rows(together.where(F.col("model") == name).drop("model")) == _rows(alone)


def test_events_are_shuffled_once_to_pair_them(spark, monkeypatch):
    monkeypatch.setattr(recommend, "HISTORY_BLOCK", 5)  # histories are longer than a block
    histories = {user: [(user * 7 + i * i) % 5 for i in range(n)] for user, n in enumerate([1, 2, 4, 5, 6, 7, 10, 23])}
    events = spark.createDataFrame([(u, i, item) for u, items in histories.items() for i, item in enumerate(items)],
                                   "user_id long, seq_no long, item_id long")
    want = Counter((a, lag, b) for items in histories.values() for lag in (1, 2, 3) for a, b in zip(items, items[lag:]))
    counts = recommend.transition_counts(events, 3)
    assert {(r.item_id, r.lag, r.next_item_id): r.n for r in counts.collect()} == want
    plan = recommend.transition_counts(events, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # events, then their pairs


def test_few_successors_are_scored_when_items_are_excluded(spark, monkeypatch):
    n = {(a, lag, b): 1 + (b * 7 + a + lag) % 40 + (500 if b % 50 == a else 0) for a in (1, 2) for lag in (1, 2) for b in range(1000)}
    counts = spark.createDataFrame([(*key, value) for key, value in n.items()], "item_id long, lag int, next_item_id long, n long")
    popularity = spark.createDataFrame([(b, b + 1) for b in range(1000)], "item_id long, rank long")
    tails = spark.createDataFrame([(7, 1, 1), (7, 2, 2), (8, 1, 5)], "user_id long, d int, item_id long")
    seen = spark.createDataFrame([(7, 1), (7, 52), (8, 0)], "user_id long, item_id long")
    written = {}

    def materialize(session, df, name="staged"):
        written[name] = workspace.materialize(session, df, name)
        return written[name]

    monkeypatch.setattr(recommend, "materialize", materialize)
    got = recommend.recommend(tails, tails, counts, popularity, 5, 2, exclude=seen).collect()
    scores = {b: 2 * n[1, 1, b] + n[2, 2, b] for b in range(1000) if b not in (1, 52)}
    best = sorted(scores, key=lambda b: (-scores[b], b))[:5]
    assert sorted((r.rank, r.item_id, r.score) for r in got if r.user_id == 7) == [(i + 1, b, scores[b]) for i, b in enumerate(best)]
    assert sorted((r.rank, r.item_id, r.score) for r in got if r.user_id == 8) == [(i, i, 0) for i in range(1, 6)]
    assert written["scores"].count() < 50


def test_sequence_scoring_matches_numpy(spark, small_dir):
    ordinals = interactions.load_ordinals(spark, small_dir)
    got = recommend.sequence_model_scoring(ordinals, k=10).collect()
    events = ordinals.select("user_id", "seq_no", "item_id").toPandas()
    items = sorted(events["item_id"].unique())
    code = {it: i for i, it in enumerate(items)}
    counts = np.zeros((len(items), len(items)))
    want = {}
    for _, hist in events.sort_values("seq_no").groupby("user_id"):
        seq = [code[i] for i in hist["item_id"]]
        for a, b in zip(seq, seq[1:]):
            counts[a, b] += 1
    for uid, hist in events.sort_values("seq_no").groupby("user_id"):
        seq = [code[i] for i in hist["item_id"]][-100:]
        s = counts[seq[-1]].copy()
        s[seq] = -np.inf
        order = sorted((c for c in range(len(items)) if np.isfinite(s[c])), key=lambda c: (-s[c], c))[:10]
        want[uid] = [(r + 1, items[c], s[c]) for r, c in enumerate(order)]
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append((r.rank, r.item_id, r.score))
    assert {u: sorted(v) for u, v in by_user.items()} == want


def test_sequence_scoring_of_a_large_catalogue(spark):
    n = 10_000
    events = [(i, s, (i + s) % n) for i in range(0, n, 2) for s in (0, 1, 2)]
    ordinals = spark.createDataFrame(events, "user_id long, seq_no long, item_id long")
    got = recommend.sequence_model_scoring(ordinals, k=2).where("user_id IN (0, 10)").orderBy("user_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 3, 1.0), (0, 2, 4, 0.0), (10, 1, 13, 1.0), (10, 2, 0, 0.0)]


def test_shuffled_batches_laws(spark, small_dir):
    rows = sequences.shuffled_batches_job(spark, small_dir).collect()
    users = sequences.training_examples_job(spark, small_dir).select("user_id").collect()
    assert sorted(r.user_id for r in rows) == sorted(r.user_id for r in users)
    n = len(rows)
    sizes = {}
    for r in rows:
        sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
    assert sorted(sizes) == list(range(len(sizes)))
    assert all(sizes[b] == 512 for b in range(len(sizes) - 1)) and sizes[len(sizes) - 1] == n - 512 * (len(sizes) - 1)


def test_approx_distinct_users(spark, data_dir):
    got = interactions.approx_distinct_users_job(spark, data_dir).first()
    table = read_table(spark, data_dir, "interactions")
    exact = table.where("user_id IS NOT NULL").select("user_id").distinct().count()
    assert abs(got.n_users_approx - exact) <= 0.05 * exact
    assert got.n_rows == table.count()


def test_report_suite_with_and_without_reuse(spark, data_dir):
    sales = read_sales(spark, data_dir)
    plain = sales_reports.report_suite(sales)
    with sales_reports.reused(sales_reports.enrich_sales(sales)) as cached:
        again = sales_reports.report_suite(sales, enriched=cached)
        for name in plain:
            assert _rows(plain[name]) == _rows(again[name]), name
    assert set(plain) == {"sales_trends", "geo_analysis", "product_analysis", "sales_correlations", "seasonality",
                          "top_products_by_region", "shipping_efficiency"}
    rows = sales_reports.sales_report_suite_job(spark, data_dir)
    assert rows.where("report = 'sales_trends'").count() == plain["sales_trends"].count()


def test_sales_trends_is_sorted(spark, data_dir):
    keys = [(r.order_year, r.order_quarter, r.order_month) for r in sales_reports.sales_trends_job(spark, data_dir).collect()]
    # Ascending with nulls first, as Spark orders by default: the undated group leads.
    assert keys == sorted(keys, key=lambda k: tuple((v is not None, v) for v in k))


def test_strict_date_validation_fails_on_bad_dates(spark, data_dir):
    sales = read_sales(spark, data_dir)
    assert sales_reports.date_validation(sales).count() > 0
    with pytest.raises(PySparkException):
        sales_reports.date_validation(sales, strict=True).collect()
    good = sales.where(is_valid_mdy("order_date") & is_valid_mdy("ship_date"))
    assert sales_reports.date_validation(good, strict=True).count() == 0


def test_kept_lines_hold_each_value_once(spark, data_dir):
    kept = medallion.kept_lines(read_sales(spark, data_dir)).schema["kept"].dataType.names
    assert [c for c in kept if c.startswith("raw_")] == ["raw_order_date", "raw_ship_date"]


def test_medallion_refresh_is_idempotent(spark, data_dir, tmp_path):
    root = str(tmp_path / "lake")
    sales = read_sales(spark, data_dir)
    first = _rows(medallion.refresh(spark, sales, root))
    silver1 = _rows(medallion.read_silver(spark, root))
    second = _rows(medallion.refresh(spark, sales, root))
    silver2 = _rows(medallion.read_silver(spark, root))
    assert first == second and silver1 == silver2
    silver = medallion.read_silver(spark, root)
    assert silver.count() == silver.select("order_id").distinct().count()
    bronze_ids = medallion.read_bronze(spark, root).select("order_id")
    assert silver.join(bronze_ids, "order_id", "left_anti").count() == 0
    totals = medallion.read_gold(spark, root).agg(F.sum("total_units_sold")).first()[0]
    assert totals == silver.agg(F.sum("units_sold")).first()[0]
    gold_dir = lake.current_path(spark, f"{root}/{medallion.GOLD}").removeprefix("file:")
    regions = {p for p in os.listdir(gold_dir) if p.startswith("region=")}
    assert len(regions) == silver.select("region").distinct().count()
    assert all(q.startswith("order_year=") for r in regions for q in os.listdir(os.path.join(gold_dir, r)))


def test_strict_dimension_check_fails_on_missing_ids(spark, data_dir):
    inter = read_table(spark, data_dir, "interactions")
    members = read_table(spark, data_dir, "members")
    catalog = read_table(spark, data_dir, "catalog")
    assert interactions.dimension_consistency(inter, members, catalog).count() > 0
    with pytest.raises(PySparkException):
        interactions.dimension_consistency(inter, members, catalog, strict=True).collect()


def test_correlations_are_null_where_undefined(spark):
    schema = "units_sold int, total_profit double, unit_price double, total_revenue double, processing_days int, profit_margin double"
    rows = [(1, 2.0, 5.0, 1.0, None, 1.0), (2, 4.0, 5.0, 2.0, 3, None), (3, float("nan"), 5.0, 3.0, 4, 0.5)]
    got = sales_reports.sales_correlations(spark.createDataFrame(rows, schema)).first()
    assert got.units_profit_corr is None and got.price_revenue_corr is None and got.days_margin_corr is None
    got = sales_reports.sales_correlations(spark.createDataFrame(rows[:2], schema)).first()
    assert got.units_profit_corr == 1.0


def test_strict_modes_fail_even_on_count(spark, small_dir):
    from marketlake.sources.tables import read_sales

    sales = read_sales(spark, small_dir)
    strict = sales_reports.enrich_sales(sales, strict=True)
    for job in (strict, sales_reports.product_analysis(strict), sales_reports.date_validation(sales, strict=True)):
        with pytest.raises(Exception, match="invalid"):
            job.count()


def test_numbering_keeps_every_row_of_a_large_frame(spark):
    from marketlake.operators.numbering import number_within

    rows = spark.range(400_000).selectExpr("id % 3 as g", "hash(id) as k", "concat('row ', id) as other")
    got = number_within(rows, ["g"], ["k"]).groupBy("g").agg({"*": "count", "seq_no": "max"}).collect()
    assert sum(r["count(1)"] for r in got) == 400_000
    assert all(r["max(seq_no)"] == r["count(1)"] - 1 for r in got)
