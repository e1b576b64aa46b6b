"""Stand-in data: draws stay near their chances, counts are exact, and any partitioning
gives the same rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from helpers import duck
from shoplens.functions.columns import geometric, keyed_uniform, poisson
from shoplens.plans import stand_in
from shoplens.sources.tables import read_table


def near(counts, chances, sigmas=5):
    """Whether the share of every likely enough value lies near its chance."""
    n = sum(counts.values())
    return all(
        abs(counts.get(value, 0) / n - w) <= sigmas * math.sqrt(w * (1 - w) / n) for value, w in chances.items() if n * w >= 20
    )


def test_poisson_and_geometric_numbers(spark):
    u = keyed_uniform(1, "test", "id")
    drawn = spark.range(40_000).select(poisson(u, 1.5).alias("p"), poisson(u, 60).alias("q"), geometric(u, 0.3).alias("g")).collect()
    assert near(Counter(r.p for r in drawn), {k: math.exp(-1.5) * 1.5**k / math.factorial(k) for k in range(20)})
    assert near(Counter(r.q for r in drawn), {k: math.exp(-60) * 60**k / math.factorial(k) for k in range(150)})
    assert near(Counter(r.g for r in drawn), {k: 0.3 * 0.7 ** (k - 1) for k in range(1, 40)})


def test_baskets_hold_products_near_their_price(spark, tables_dir):
    orders, products = (read_table(spark, tables_dir, t) for t in ("packed_orders", "products"))
    out = stand_in.stand_in_baskets(orders, products).toPandas()
    con = duck(tables_dir)
    want = dict(con.execute("SELECT order_id, total_amount FROM packed_orders WHERE item_count > 0 AND total_amount > 0").fetchall())
    price = dict(con.execute("SELECT product_id, price FROM products").fetchall())
    sizes = out.groupby("order_id")["line_no"].agg(["count", "min", "max"])
    assert set(sizes.index) == set(want) and (sizes["min"] == 1).all() and (sizes["max"] == sizes["count"]).all()
    chances = {k: 0.3 * 0.7 ** (k - 1) for k in range(1, 10)} | {10: 0.7**9}
    assert near(Counter(sizes["count"]), chances)
    n = out["order_id"].map(sizes["count"])
    assert (out["target"] == out["order_id"].map(want) / n).all() and (out["unit_price"] == out["product_id"].map(price)).all()
    inside = (out["unit_price"] >= 0.5 * out["target"]) & (out["unit_price"] <= 1.5 * out["target"])
    prices = sorted(price.values())
    some = out["target"].map(lambda t: any(0.5 * t <= p <= 1.5 * t for p in (prices[0], prices[-1])) or prices[0] < t < prices[-1])
    assert inside[some].mean() > 0.99 and inside.mean() < 1.0001
    assert near(Counter(out["quantity"]), {1: math.exp(-1.5) * 2.5} | {k: math.exp(-1.5) * 1.5**k / math.factorial(k) for k in range(2, 9)})
    again = stand_in.stand_in_baskets(orders.repartition(5), products.repartition(3)).toPandas()
    key = ["order_id", "line_no"]
    assert out.sort_values(key, ignore_index=True).equals(again.sort_values(key, ignore_index=True))


def test_every_product_near_a_price_is_equally_likely(spark):
    products = spark.createDataFrame([(i, float(p)) for i, p in enumerate([1, 50, 60, 60, 150, 151, 900])], "product_id bigint, price double")
    orders = spark.createDataFrame([(str(i), 100.0, 1) for i in range(4_000)], "order_id string, total_amount double, item_count int")
    out = stand_in.stand_in_baskets(orders, products).where("target = 100").collect()
    assert near(Counter(r.product_id for r in out), dict.fromkeys([1, 2, 3, 4], 0.25)) and {r.product_id for r in out} == {1, 2, 3, 4}
    far = spark.createDataFrame([(str(i), 1e6, 1) for i in range(1_000)], "order_id string, total_amount double, item_count int")
    assert near(Counter(r.product_id for r in stand_in.stand_in_baskets(far, products).collect()), dict.fromkeys(range(7), 1 / 7))


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_stand_in_orders_keep_the_mix_of_each_month(spark, folder, request):
    root = request.getfixturevalue(folder)
    out = stand_in.stand_in_orders_job(spark, root).toPandas()
    con = duck(root)
    con.execute("""CREATE VIEW cur AS SELECT DISTINCT order_id, date_trunc('month', order_date)::DATE AS month, payment_method
                   FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1""")
    sizes = dict(con.execute("SELECT month, count(*) FROM cur GROUP BY 1").fetchall())
    assert out.groupby("month").size().to_dict() == sizes
    assert all((g["order_no"].sort_values().to_numpy() == range(1, len(g) + 1)).all() for _, g in out.groupby("month"))
    assert (out["order_time"].dt.date.map(lambda d: d.replace(day=1)) == out["month"]).all()
    assert out["order_time"].dt.hour.between(8, 21).all() and (out["order_time"].dt.second == 0).all()
    pays = con.execute("SELECT month, payment_method, count(*) FROM cur GROUP BY ALL").fetchall()
    sold = con.execute("""
        WITH l AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines WHERE quantity > 0)
        SELECT month, category, sum(quantity) FROM l JOIN cur USING (order_id) JOIN products USING (product_id) GROUP BY ALL""").fetchall()
    for column, table in (("payment_method", pays), ("category", sold)):
        for month, group in out.groupby("month"):
            mix = {label: float(n) for m, label, n in table if m == month}
            counts = Counter(x if isinstance(x, str) else None for x in group[column])
            assert near(counts, {label: n / sum(mix.values()) for label, n in mix.items()} or {None: 1}) and set(counts) <= (set(mix) or {None})


def test_active_customers_of_each_year(spark, tables_dir):
    shoppers = read_table(spark, tables_dir, "shoppers")
    out = stand_in.yearly_active_customers(shoppers).toPandas()
    again = stand_in.yearly_active_customers(shoppers.repartition(9)).toPandas()
    key = ["year", "customer_id"]
    assert out.sort_values(key, ignore_index=True).equals(again.sort_values(key, ignore_index=True))
    joined = dict(duck(tables_dir).execute("SELECT customer_id, greatest(min(year(join_date)), 2018) FROM shoppers GROUP BY 1").fetchall())
    before = set()
    for year in range(2018, 2025):
        now = out[out["year"] == year]
        new, old = set(now[now["is_new"]]["customer_id"]), set(now[~now["is_new"]]["customer_id"])
        assert new == {c for c, y in joined.items() if y == year}
        assert old <= before and len(old) == len(before) * 7 // 10 and len(now) == len(new) + len(old)
        before = new | old
