"""CSV exports keep every value, and load by header name."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.plans import orders
from shoplens.plans.imports import shop_csv_import
from shoplens.sources.storage import export_csv, run_dir
from shoplens.sources.tables import SchemaMismatch, read_csv_table, read_table, schema_of


def test_odd_text_survives(spark):
    # Made-up customers with text that CSV files tend to lose.
    texts = ["00123", "", None, ' a "b", c ', "back\\slash\\", "two\nlines\r\n", '"', "é, ñ", "\\N", "#"]
    when = dt.datetime(2018, 3, 11, 2, 30, 0, 123456)
    rows = [(f"C{i}", t, t, t, t, t, t, t, t, when, None, when, 0.1 + i / 3, i % 2 == 0, t) for i, t in enumerate(texts)]
    path = run_dir(spark, "csv") + "/shoppers.csv"
    table = spark.createDataFrame(rows, schema_of("shoppers"))
    export_csv(table.select("channel", *table.columns[:-1]).selectExpr("1 AS undeclared", "*"), path)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = read_csv_table(spark, path, "shoppers")
        assert found.schema == table.schema
        assert sorted(map(tuple, found.collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_missing_column_fails(spark, small_dir):
    path = run_dir(spark, "csv") + "/shoppers.csv"
    export_csv(read_table(spark, small_dir, "shoppers").drop("email"), path)
    with pytest.raises(SchemaMismatch):
        read_csv_table(spark, path, "shoppers")


def test_all_exports_are_loaded(spark, odd_dir):
    exports, out = run_dir(spark, "csv"), run_dir(spark, "csv_loaded")
    for name in ("shoppers", "products", "shop_orders", "order_lines"):
        export_csv(read_table(spark, odd_dir, name), f"{exports}/{name}.csv")
    shop_csv_import(spark, exports, out)
    for name in ("shoppers", "products", "shop_orders", "order_lines"):
        landed, loaded = read_table(spark, odd_dir, name), read_table(spark, out, name)
        assert landed.exceptAll(loaded).isEmpty() and loaded.exceptAll(landed).isEmpty()


def test_ramp_writes_a_total_for_each_phase(spark, small_dir):
    out = run_dir(spark, "ramp")
    months = orders.ramp_scale_job(spark, small_dir, out).collect()
    totals = {r.phase: r.scaled_total for r in spark.read.parquet(f"{out}/phase_totals").collect()}
    assert set(totals) == {m.phase for m in months}
    for phase, total in totals.items():
        assert total == pytest.approx(sum(m.scaled for m in months if m.phase == phase))
