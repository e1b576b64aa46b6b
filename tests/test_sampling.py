"""Seeded sampling jobs: exact counts, valid keys, tolerances and independence from the
partition count, checked by brute force on small tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from shoplens.functions.columns import keyed_uniform
from shoplens.plans import customers, sampling
from shoplens.sources.tables import read_table


def _pdf(df):
    return df.toPandas()


def test_assign_weighted_shares_and_repeatability(spark, tables_dir):
    a = _pdf(sampling.assign_weighted_job(spark, tables_dir))
    n = len(a)
    assert a["customer_id"].is_unique
    for label, w in sampling.CHANNEL_WEIGHTS.items():
        share = (a["drawn_channel"] == label).mean()
        assert abs(share - w) <= 4 * math.sqrt(w * (1 - w) / n)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = _pdf(sampling.assign_weighted_job(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a.sort_values("customer_id").reset_index(drop=True).equals(b.sort_values("customer_id").reset_index(drop=True))


def test_inject_nulls_rate_and_untouched_rows(spark, tables_dir):
    src = _pdf(read_table(spark, tables_dir, "shoppers").select("customer_id", "email"))
    out = _pdf(sampling.inject_nulls_job(spark, tables_dir))
    assert len(out) == len(src)
    m = src["email"].notna().sum()
    blanked = m - out["email"].notna().sum()
    assert abs(blanked - 0.2 * m) <= 4 * math.sqrt(0.16 * m)
    kept = out.dropna(subset=["email"]).merge(src, on=["customer_id", "email"])
    assert len(kept) >= out["email"].notna().sum()


@pytest.mark.parametrize("rekey", [False, True])
def test_inject_duplicates_adds_exact_copies(spark, small_dir, rekey):
    s = read_table(spark, small_dir, "shoppers").select("customer_id", "first_name", "last_name", "email", "join_date")
    out = _pdf(sampling.inject_duplicates(s, 500, rekey, seed=7))
    src = _pdf(s)
    assert len(out) == len(src) + 500
    added = out[out["is_added"]].drop(columns="is_added")
    if rekey:
        assert added["customer_id"].str.startswith("D").all()
        added = added.assign(customer_id="C" + added["customer_id"].str[1:])
    key = ["customer_id", "first_name", "last_name"]
    assert len(added.merge(src.drop_duplicates(key), on=key)) == 500


@pytest.mark.parametrize("n", [50, 2000])
def test_resize_sample_exact_size(spark, small_dir, n):
    out = _pdf(sampling.resize_sample_job(spark, small_dir, n=n))
    cur = _pdf(read_table(spark, small_dir, "shop_orders").select("order_id").distinct())
    assert sorted(out["draw"]) == list(range(1, n + 1))
    assert set(out["order_id"]) <= set(cur["order_id"])
    if n <= len(cur):
        assert out["order_id"].is_unique
    else:
        assert set(out["order_id"]) == set(cur["order_id"])


def test_sample_per_group_distinct_active_products(spark, small_dir):
    out = _pdf(sampling.sample_per_group_job(spark, small_dir, k=3))
    active = set(_pdf(read_table(spark, small_dir, "products").where("is_active").select("product_id"))["product_id"])
    orders = _pdf(read_table(spark, small_dir, "shop_orders").select("order_id").distinct())
    assert set(out["product_id"]) <= active
    g = out.groupby("order_id")
    assert (g["product_id"].nunique() == 3).all() and (g.size() == 3).all()
    assert set(out["order_id"]) == set(orders["order_id"])


def test_pick_eligible_against_brute_force(spark, small_dir):
    out = _pdf(sampling.pick_eligible_job(spark, small_dir))
    cur = _pdf(read_table(spark, small_dir, "shop_orders").select("order_id", "order_date").distinct())
    cust = _pdf(read_table(spark, small_dir, "shoppers").select("customer_id", "join_date").distinct())
    joined = {c: t for c, t in zip(cust["customer_id"], cust["join_date"])}
    expected = {o for o, t in zip(cur["order_id"], cur["order_date"]) if (cust["join_date"] <= t).any()}
    assert set(out["order_id"]) == expected and out["order_id"].is_unique
    for _, r in out.iterrows():
        assert joined[r["customer_id"]] <= r["order_date"]


def test_expand_events_matches_plan(spark, small_dir):
    plan = _pdf(customers.daily_demand(read_table(spark, small_dir, "shoppers")))
    ev = _pdf(sampling.expand_events_job(spark, small_dir))
    per_day = ev.groupby("day").size()
    want = plan.set_index("day")["orders"]
    assert per_day.reindex(want.index, fill_value=0).tolist() == want.tolist()
    hours = pd.to_datetime(ev["ts"]).dt.hour
    assert ((hours >= 9) & (hours < 21)).all()
    assert (pd.to_datetime(ev["ts"]).dt.date == pd.to_datetime(ev["day"]).dt.date).all()


def test_keyed_uniform_is_uniform_and_stable(spark):
    df = spark.range(20000).select(keyed_uniform(3, "t", "id").alias("u"))
    u = df.toPandas()["u"]
    assert u.between(0, 1, inclusive="neither").all()
    assert abs(u.mean() - 0.5) < 0.01
    again = spark.range(20000).repartition(7).select("id", keyed_uniform(3, "t", "id").alias("u")).toPandas()
    assert again.sort_values("id")["u"].reset_index(drop=True).equals(u)
