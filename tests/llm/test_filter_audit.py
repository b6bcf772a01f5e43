"""The filter audit against a plain version that applies every order to every document."""

from __future__ import annotations

import itertools
import os
import re

import pytest
from pyspark.sql import functions as F

from marketlake.llm import filter_audit


def plain_version(docs, labels):
    """{(part, order, step): the other columns} for rows of (doc_id, lang, text) and {doc_id: (quality, toxic)}."""
    first = {}
    for doc_id, _, text in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    parts = {}
    for doc_id, lang, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        quality, toxic = labels.get(doc_id, (None, None))
        parts.setdefault(lang or "", []).append(({f for f in fails if fails[f]}, quality == 1, toxic == 1))
    want, removed_by = {}, {}
    for part, rows in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                total = sum(f in r[0] for r in rows)
                want[part, "".join(order), step] = (
                    len(left), len(gone), total - len(gone), sum(r[0] == {f} for r in rows),
                    sum(r[1] for r in gone), sum(r[2] for r in gone))
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def _by_key(df):
    rows = df.collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(got) == len(rows)
    return got


def test_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", " \t\n", "A B", long, long + " #", long.upper(), "a " * 150, "a " * 40_000, " " + long, long, long, "É È"]
    docs = [(i, [None, "en", ""][i % 3], t) for i, t in enumerate(texts * 3)]
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, len(docs), 2)}
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, lang string, text string, repeated int").repartition(4)
    marks = spark.createDataFrame([(i, *map(int, v)) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    assert _by_key(filter_audit.audit_documents(rows, marks)) == plain_version(docs, labels)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_job_on_whole_tables(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    assert _by_key(filter_audit.filter_audit_job(spark, data_dir)) == plain_version(docs, labels)


def test_no_documents_and_rows_without_an_id(spark):
    marks = spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int")
    schema = "doc_id long, lang string, text string"
    assert filter_audit.audit_documents(spark.createDataFrame([], schema), marks).count() == 0
    got = filter_audit.audit_documents(spark.createDataFrame([(None, "en", "x"), (5, "en", "x"), (5, "en", "x")], schema), marks)
    last = got.where("filter_order = 'EABCD' AND step = 1").first()
    assert (last.kept, last.removed, last.good_lost) == (2, 1, 0)


def test_orders_of_any_number_of_filters():
    for n in range(1, 6):
        orders = [o for o, _ in filter_audit.all_orders(filter_audit.diagram({}, range(n)), range(n))]
        assert sorted(orders) == sorted(itertools.permutations(range(n)))


def test_filters_by_condition(spark):
    docs = spark.range(100).withColumn("part", F.lit("all"))
    got = filter_audit.audit_filters(docs, {"x": F.col("id") < 10, "y": F.col("id") < 30}, F.col("part"), F.lit(True), F.lit(None).cast("boolean"))
    rows = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in got.collect()}
    assert rows == {("xy", 1): (90, 10, 0, 0, 10, 0, 10), ("xy", 2): (70, 20, 10, 20, 20, 0, 50),
                    ("yx", 1): (70, 30, 0, 20, 30, 0, 50), ("yx", 2): (70, 0, 10, 0, 0, 0, 10)}
