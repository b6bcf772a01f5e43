"""Fill-in-the-middle texts against a plain version that splits every text."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import infill

UNITS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^.!?\n]*[.!?\n]|[^.!?\n]+"}


def plain_version(doc_id, text, unit="line", seed=7, rate=100, spm_rate=50):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted([h[0] % (len(units) + 1), h[1] % (len(units) + 1)])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    parts = [f"<P>{prefix}", f"<S>{suffix}"]
    form = "spm" if h[3] % 100 < spm_rate else "psm"
    return len(units), form, len(prefix), len(middle), "".join(parts if form == "psm" else parts[::-1]) + f"<M>{middle}"


TEXTS = [None, "", "\n", "one", "one\n", "a\nb\n\nc", "ß\nüß 𝄞𝄞\nwörter. Ja! Nein", "has <M> in it\nx", "<P\n<S\n>", "...\n!",
         "line\n" * 50_000, "long 𝄞" * 40_000, "\n".join(str(i) for i in range(300)), "a\r\nb c\x00\n"]


@pytest.mark.parametrize("unit", ["line", "sentence"])
def test_outputs_equal_the_plain_version(spark, unit):
    rows = [(i if i % 11 else None, t, "kept", 1.5) for i, t in enumerate(TEXTS * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infill string, digest double").repartition(3)
    got = infill.fill_in_middle(docs, unit=unit, rate=90)
    assert got.columns == ["doc_id", "text", "digest", "infill"]
    back = got.withColumn("restored", infill.restore(F.col("infill.output"), F.col("infill.form"))).collect()
    assert len(back) == len(rows) and {r.infill.form for r in back} == {"plain", "psm", "spm"}
    for r in back:
        assert tuple(r.infill) == plain_version(r.doc_id, r.text, unit, rate=90)
        assert r.restored == (r.text or "") and r.digest == 1.5


def test_job_equals_the_plain_version_on_whole_tables(spark):
    for name in ("sf0.01", "odd"):
        data_dir = os.path.join(os.environ["TEST_DATA_DIR"], name)
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
        rows = infill.infill_job(spark, data_dir).collect()
        assert len(rows) == len(texts)
        for r in rows:
            *shape, output = plain_version(r.doc_id, texts[r.doc_id])
            assert [r.n, r.form, r.prefix_chars, r.middle_chars] == shape
            assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
            assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_no_documents(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ranks_equal_counts():
    codes = np.random.default_rng(5).integers(0, 4, 1000).astype(np.uint8)
    matrix = infill.WaveletMatrix(codes, 2)
    positions = np.arange(1001)
    for code in range(4):
        assert (matrix.rank(code, positions) == np.concatenate([[0], np.cumsum(codes == code)])).all()
