"""Known answers on small hand-built rows, worked out by hand from the job definitions.
The rows are made up for the tests; they include nulls, blanks and malformed text."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from helpers import duck
from shoplens.functions.columns import clean_number, quarter_start
from shoplens.operators import stats
from shoplens.operators.sequence import global_sequence, rank_in_group
from shoplens.plans import categories, legacy, lines, orders, reports

D = dt.date
T = dt.datetime


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_resample_count_zero_fills(spark):
    o = spark.createDataFrame([("a", T(2024, 1, 5)), ("b", T(2024, 3, 9)), ("b", T(2024, 3, 9))],
                              "order_id string, order_date timestamp_ntz")
    out = orders.resample_count(o, D(2024, 1, 1), D(2024, 3, 31)).orderBy("month_end")
    assert rows(out, "month_end", "orders") == [(D(2024, 1, 31), 1), (D(2024, 2, 29), 0), (D(2024, 3, 31), 1)]


def test_cohort_retention_calendar_months(spark):
    o = spark.createDataFrame(
        [("A", T(2024, 1, 31)), ("A", T(2024, 2, 1)), ("B", T(2024, 1, 2)), ("B", T(2024, 4, 1)), (None, T(2024, 1, 3))],
        "customer_id string, order_date timestamp_ntz",
    )
    out = orders.cohort_retention(o).orderBy("cohort_index")
    assert rows(out, "cohort_index", "customers", "cohort_size", "retention") == [
        (0, 2, 2, 1.0), (1, 1, 2, 0.5), (3, 1, 2, 0.5)
    ]


def test_explode_basket_drops_bad_tokens(spark):
    o = spark.createDataFrame(
        [("o1", "P1(x2)|junk|P7(x10)|p3(x1)|P4 (x2)|(x3)|P5(x)"), ("o2", ""), ("o3", None)],
        "order_id string, products_list string",
    )
    out = legacy.explode_basket(o).orderBy("order_id", "position")
    assert rows(out, "order_id", "position", "sku", "quantity") == [("o1", 1, "P1", 2), ("o1", 3, "P7", 10)]


def test_invoice_totals_examples(spark):
    ln = spark.createDataFrame(
        [("a", 25.0, 2, 0.0), ("b", 100.0, 1, None)], "order_id string, unit_price double, quantity int, discount double"
    )
    flagged = spark.createDataFrame([("b",)], "order_id string")
    out = {r["order_id"]: r["total"] for r in lines.invoice_totals(ln, flagged).collect()}
    assert out == {"a": 58.99, "b": 98.0}


def test_clean_number_and_quarter_text(spark):
    df = spark.createDataFrame([(" $1,234.5 ",), ("7.2%",), ("-3",), ("n/a",), ("-",), ("",), (None,), ("1 000",), ("NaN",)],
                               "t string")
    got = [r[0] for r in df.select(clean_number("t")).collect()]
    assert got[:3] == pytest.approx([1234.5, 0.072, -3.0])
    assert got[3:7] == [None, None, None, None] and got[7] == 1000.0 and got[8] is None
    q = spark.createDataFrame([("2018 Q1",), ("2018q3",), (" 2020 q4 ",), ("Q1 2018",)], "q string")
    assert [r[0] for r in q.select(quarter_start("q")).collect()] == [D(2018, 1, 1), D(2018, 7, 1), D(2020, 10, 1), None]


def test_category_mix_two_of_six(spark):
    products = spark.createDataFrame([(c,) for c in ["A", "b ", "C", "d and e", "E", "f"]], "category string")
    nr = spark.createDataFrame([("s", D(2020, 1, 1), "a, D & E, , zzz")], "entity string, period_start date, top_categories string")
    out = {r["category_key"]: r["weight"] for r in categories.category_mix(nr, products).collect()}
    assert out["a"] == pytest.approx(0.4) and out["d & e"] == pytest.approx(0.4)
    assert sorted(v for k, v in out.items() if k not in ("a", "d & e")) == pytest.approx([0.05] * 4)


def test_sequences_are_gap_free_and_skew_safe(spark):
    # One hot group holding most rows, plus small groups.
    data = [("hot", i) for i in range(500)] + [(f"g{j}", i) for j in range(20) for i in range(3)]
    df = spark.createDataFrame(data, "g string, v int").repartition(7)
    seq = global_sequence(df, ["g", "v"]).orderBy("g", "v").collect()
    assert [r["seq"] for r in seq] == list(range(1, len(data) + 1))
    ranked = rank_in_group(df, ["g"], ["v"]).collect()
    assert all(r["rank"] == r["v"] + 1 for r in ranked)


def test_sequence_of_wide_rows_survives_a_write(spark, tmp_path):
    # The rows carry wide payload columns and come out of a join, so the row branch and
    # the count branch of the numbering see differently shaped plans; writing the result
    # evaluates the full-width plan.
    keys = spark.range(0, 200_000, 1, 16).select(
        (F.col("id") % 97).alias("g"), ((F.col("id") * 7919) % 200_003).alias("v"),
    )
    names = spark.range(97).select(F.col("id").alias("g"), F.repeat(F.lit("x"), 40).alias("pad"))
    wide = keys.join(names, "g").withColumn("pad2", F.concat("pad", F.col("v").cast("string")))
    path = str(tmp_path / "numbered")
    global_sequence(wide, ["g", "v"]).write.parquet(path)
    got = spark.read.parquet(path).select("g", "v", "seq").toPandas().sort_values(["g", "v"])
    assert len(got) == 200_000
    assert got["seq"].tolist() == list(range(1, 200_001))


def test_yearly_stats_rounds_half_away_from_zero(spark):
    o = spark.createDataFrame([(T(2020, 1, 1), 0.125), (T(2020, 2, 1), 0.0), (T(2021, 1, 1), 1.005)],
                              "order_date timestamp_ntz, total double")
    out = {r["year"]: (r["orders"], r["revenue"]) for r in orders.yearly_stats(o).collect()}
    assert out[2020] == (2, 0.13) and out[None][0] == 3


def test_newest_report_wins_and_counts_versions(spark):
    r = spark.createDataFrame(
        [("s", "2018 Q1", T(2018, 5, 1), "1"), ("s", "2018q1", T(2018, 9, 1), "2"), ("s", "2018 Q2", T(2018, 8, 1), "3")],
        "entity string, quarter string, reported_at timestamp_ntz, total_sales_usd_mln string",
    )
    out = {r["period_start"]: (r["total_sales_usd_mln"], r["versions"]) for r in reports.newest_reports(r).collect()}
    assert out == {D(2018, 1, 1): ("2", 2), D(2018, 4, 1): ("3", 1)}


def _brute_quantile(xs, p):
    xs = sorted(xs)
    pos = p * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(7)
    groups = {
        "hot": [round(rnd.uniform(0, 100), 2) for _ in range(3000)] + [5.0] * 500,
        "one": [42.0],
        "ties": [1.0, 1.0, 1.0, 2.0],
        None: [3.0, 9.0],
    }
    rows_ = [(g, v) for g, vs in groups.items() for v in vs] + [("hot", None), ("empty", None)]
    df = spark.createDataFrame(rows_, "g string, v double").repartition(8)
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    got = {r["g"]: (r["n"], r["q"]) for r in stats.exact_quantiles(df, ["g"], "v", probs).collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g][0] == len(vs)
        assert got[g][1] == pytest.approx([_brute_quantile(vs, p) for p in probs])
    whole = stats.exact_quantiles(df, [], "v", probs).collect()[0]
    every = [v for vs in groups.values() for v in vs]
    assert whole["n"] == len(every) and whole["q"] == pytest.approx([_brute_quantile(every, p) for p in probs])


def test_backcast_truncates_at_every_step(spark):
    monthly = spark.createDataFrame(
        [("s", D(2019, 5, 1), 9), ("s", D(2023, 1, 1), 60), ("s", D(2023, 2, 1), None), ("s", D(2023, 3, 1), 40), ("t", D(2023, 1, 1), 5)],
        "entity string, month date, est_customers bigint",
    )
    rates = spark.createDataFrame([("s", 2022, 0.5), ("s", 2021, 0.0), ("t", 2022, 0.1)], "entity string, year int, rate double")
    out = reports.backcast_cohorts(monthly, rates).orderBy("entity", "year")
    # 100 / 0.7 is 142.86, and 142 / 0.5 is 284; nothing is known before a rate of zero.
    assert rows(out, "entity", "year", "customers") == [
        ("s", 2019, None), ("s", 2020, None), ("s", 2021, 284), ("s", 2022, 142), ("s", 2023, 100), ("t", 2023, 5)
    ]


def test_histograms_of_several_columns(spark):
    values = [(0.0, 5, None), (1.0, 5, None), (9.9, 5, None), (10.0, None, None), (None, 5, None)]
    df = spark.createDataFrame(values, "a double, b int, c double")
    got = {}
    for r in stats.histograms(df, ["a", "b", "c"], bins=4).orderBy("bin").collect():
        got.setdefault(r.column_name, []).append((r.bin_lo, r.bin_hi, r["count"]))
    assert got == {
        "a": [(0.0, 2.5, 2), (2.5, 5.0, 0), (5.0, 7.5, 0), (7.5, 10.0, 2)],
        "b": [(5.0, 5.0, 4), (5.0, 5.0, 0), (5.0, 5.0, 0), (5.0, 5.0, 0)],
    }


def test_box_of_a_whole_table(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "v double")
    (box,) = stats.box_stats(df, [], "v").collect()
    assert box.asDict() == {"n": 5, "q1": 2.0, "median": 3.0, "q3": 4.0, "iqr": 2.0, "lower_whisker": 1.0, "upper_whisker": 4.0, "outliers": 1}


def test_approximate_figures_keep_their_bounds(spark, tables_dir):
    totals = sorted(r.total for r in orders.load_current_orders(spark, tables_dir).select("total").collect())
    for p, value in orders.approx_order_value_quantiles_job(spark, tables_dir).collect():
        first, last = bisect.bisect_left(totals, value) + 1, bisect.bisect_right(totals, value)
        assert first <= last
        assert first - 0.01 * len(totals) <= p * len(totals) <= last + 0.01 * len(totals)
    exact = {m: n for m, n in duck(tables_dir).execute(
        "SELECT date_trunc('month', order_date)::DATE, count(DISTINCT customer_id) FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1"
    ).fetchall()}
    estimated = {r.month: r.customers_est for r in orders.approx_monthly_customers_job(spark, tables_dir).collect()}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[m] - n) <= 0.1 * n for m, n in exact.items())


def test_products_bought_together(spark):
    held = [("o1", 1), ("o1", 2), ("o1", 2), ("o1", 3), ("o2", 2), ("o2", 1), ("o3", 3), ("o4", None), (None, 3), (None, 1)]
    found = lines.bought_together(spark.createDataFrame(held, "order_id string, product_id bigint"))
    # Rows without an order id make one basket, but no order.
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, 2, 3, 2, pytest.approx(2 * 4 / 6)), (1, 3, 2, 3, 3, pytest.approx(2 * 4 / 9)), (2, 3, 1, 2, 3, pytest.approx(4 / 6)),
    ]
    # Lines are shuffled by order alone, not by order and product before.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan and not re.search(r"hashpartitioning\(order_id#\d+, product_id", plan)
    assert lines.bought_together(spark.createDataFrame([], "order_id string, product_id bigint")).isEmpty()
