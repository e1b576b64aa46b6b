"""The category plan on made-up reports, and over whole tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.plans.categories import category_sales_plan, category_sales_plan_job


def _plan(spark, listed, catalog):
    month = dt.date(2020, 5, 1)
    monthly = spark.createDataFrame([("shop", month, 2.0), ("shop", dt.date(2020, 6, 1), None)], "entity string, month date, sales_usd_mln double")
    report = spark.createDataFrame([("shop", dt.date(2020, 4, 1), listed)], "entity string, period_start date, top_categories string")
    products = spark.createDataFrame([(c,) for c in catalog], "category string")
    rows = category_sales_plan(monthly, report, products).collect()
    assert {r.month for r in rows} == {month} and len(rows) == len(catalog)
    assert sum(r.weight for r in rows) == pytest.approx(1)
    assert sum(r.sales_usd for r in rows) == pytest.approx(2e6)
    return {r.category_key: (r.place, r.weight) for r in rows}


def test_places_and_shares(spark):
    catalog = ["a", "b", "c", "d", "e"]
    assert set(_plan(spark, None, catalog).values()) == {(None, 0.2)}
    assert _plan(spark, "B, unknown, b", catalog)["b"] == (1, 0.5)
    two = _plan(spark, "c, a", catalog)
    assert two["c"][0] == 1 and 0.26 < two["c"][1] < 0.49 and two["a"] == (2, pytest.approx(0.5 - two["c"][1]))
    many = _plan(spark, "d, c, b, a", catalog)
    assert [many[k][0] for k in "dcbae"] == [1, 2, 3, None, None]
    assert 0.30 < many["d"][1] < 0.45 and sum(many[k][1] for k in "dcb") == pytest.approx(0.5)
    assert _plan(spark, "a", ["a"]) == {"a": (1, 1.0)}


def test_whole_tables_at_any_partitioning(spark, tables_dir):
    plan = category_sales_plan_job(spark, tables_dir)
    sums = plan.groupBy("entity", "month").agg(F.sum("weight").alias("w"), F.min("weight").alias("least"))
    assert sums.count() > 0 and sums.where("abs(w - 1) > 1e-9 or least < 0").isEmpty()
    digest = F.sum(F.xxhash64(*plan.columns).cast("decimal(38,0)"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    first = plan.agg(digest).first()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert category_sales_plan_job(spark, tables_dir).agg(digest).first() == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
