"""CSV round trips: text made up to be awkward, and every sales report."""

from __future__ import annotations

import os

import pytest

from marketlake.plans.report_export import compare_copy, export_reports, sales_csv_export_job
from marketlake.plans.sales_reports import report_suite
from marketlake.sources.tables import read_csv, read_sales, write_csv

TEXTS = [None, "", " a ", '"', 'a"b', "a\\", '\\"', "a,b", "x\ny", "x\r\ny", "é", "null", "#c", "\t"]
SCHEMA = "n int, text string, again string, x double, xs array<double>"


def test_awkward_text_survives(spark, tmp_path):
    rows = [(i, t, t, 0.1 + i, [0.1, None]) for i, t in enumerate(TEXTS)] + [(None,) * 5] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    result = export_reports(spark, {"awkward": table}, str(tmp_path)).first()
    assert tuple(result) == ("awkward", 16, 2 + 2 * 4, 2, 0)
    write_csv(table.limit(0), str(tmp_path / "none"))
    assert read_csv(spark, str(tmp_path / "none"), table.schema).count() == 0


def test_changes_are_counted_on_both_sides(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "n int, t string")
    b = spark.createDataFrame([(1, "x"), (2, ""), (2, None)], "n int, t string")
    assert tuple(compare_copy(a, b).first()) == (3, 1, 1, 2)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_reports_survive_the_export(spark, data_set):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data_set)
    rows = {r.report: r for r in sales_csv_export_job(spark, data_dir).collect()}
    reports = report_suite(read_sales(spark, data_dir))
    assert {n: r.n_rows for n, r in rows.items()} == {n: df.count() for n, df in reports.items()}
    assert all(r.n_changed == 0 for r in rows.values())
