"""Customer jobs over the ``shoppers`` export (with its copies) and current orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import month_start
from shoplens.operators.sequence import rank_in_group, running_total
from shoplens.operators.stats import box_stats
from shoplens.operators.topk import top_k
from shoplens.operators.versions import current_orders
from shoplens.plans.lines import top_products_job
from shoplens.plans.orders import CURRENT_ORDERS_CTE, buyer_types, lifetime_value
from shoplens.plans.products import low_stock_job
from shoplens.sources.storage import materialize, run_dir, write_parquet
from shoplens.sources.tables import read_table

START, END = dt.date(2018, 1, 1), dt.date(2024, 12, 31)


def distinct_customers(shoppers: DataFrame, *cols: str) -> DataFrame:
    """One row per customer id (rows with one id are identical copies)."""
    return shoppers.select("customer_id", *cols).distinct()


def first_order_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose first order came at the moment of joining, against later ones."""
    c = distinct_customers(read_table(spark, root, "shoppers"), "join_date", "first_order_date").where(
        F.col("first_order_date").isNotNull()
    )
    counts = c.agg(
        F.count_if(F.col("first_order_date") == F.col("join_date")).alias("on_join"),
        F.count_if(F.col("first_order_date") != F.col("join_date")).alias("later"),
    )
    rows = counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("on_join").alias("timing"), F.col("on_join").alias("customers")),
                F.struct(F.lit("later").alias("timing"), F.col("later").alias("customers")),
            )
        ),
        (F.col("on_join") + F.col("later")).alias("__all"),
    )
    return rows.select("timing", "customers", F.try_divide(F.col("customers"), F.col("__all")).alias("share"))


FIRST_ORDER_LAG_SQL = """
WITH c AS (SELECT DISTINCT customer_id, join_date, first_order_date FROM shoppers WHERE first_order_date IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE first_order_date = join_date) AS a, count(*) FILTER (WHERE first_order_date <> join_date) AS b
      FROM c)
SELECT 'on_join' AS timing, a AS customers, a / (a + b) AS share FROM t
UNION ALL SELECT 'later', b, b / (a + b) FROM t
"""


def customer_base(shoppers: DataFrame, first_year: int = 2018, last_year: int = 2024) -> DataFrame:
    """Per year: joiners within the year and all customers joined by its end."""
    c = distinct_customers(shoppers, "join_date")
    per_year = c.groupBy(F.year("join_date").alias("year")).agg(F.count(F.lit(1)).alias("joined"))
    years = shoppers.sparkSession.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    earlier = per_year.where(F.col("year") < first_year).agg(F.coalesce(F.sum("joined"), F.lit(0)).alias("__before"))
    j = years.join(per_year, "year", "left").crossJoin(F.broadcast(earlier))
    run = F.sum(F.coalesce("joined", F.lit(0))).over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0))
    return j.select(
        "year", F.coalesce("joined", F.lit(0)).cast("bigint").alias("joined"), (F.col("__before") + run).cast("bigint").alias("base")
    )


def customer_base_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_base(read_table(spark, root, "shoppers"))


CUSTOMER_BASE_SQL = """
WITH c AS (SELECT DISTINCT customer_id, join_date FROM shoppers)
SELECT y::INT AS year, (SELECT count(*) FROM c WHERE year(join_date) = y)::BIGINT AS joined,
       (SELECT count(*) FROM c WHERE year(join_date) <= y)::BIGINT AS base
FROM range(2018, 2025) t(y)
"""


# Yearly demand factors of the daily plan; years not listed use the last factor.
YEAR_FACTORS = {2018: 0.15, 2019: 0.35, 2020: 0.6, 2021: 0.85, 2022: 1.0, 2023: 0.7, 2024: 0.7}
WEEKEND_FACTOR, REPEAT_RATE, DAILY_CAP = 1.2, 2.0, 300


def daily_demand(shoppers: DataFrame, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Planned orders per day: ``min(300, max(1, floor(base * 2 / 365 * factor)))`` with
    ``base`` the customers joined by the end of the day and the year and weekend factors."""
    spark = shoppers.sparkSession
    c = distinct_customers(shoppers, "join_date")
    per_day = c.groupBy(F.to_date("join_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    before = per_day.where(F.col("day") < F.lit(start)).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("__before"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    run = F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    base = days.join(per_day, "day", "left").crossJoin(F.broadcast(before)).select(
        "day", (F.col("__before") + run).cast("bigint").alias("base")
    )
    yf = None
    for y, f in sorted(YEAR_FACTORS.items()):
        yf = F.when(F.year("day") == y, F.lit(f)) if yf is None else yf.when(F.year("day") == y, F.lit(f))
    yf = yf.otherwise(F.lit(YEAR_FACTORS[max(YEAR_FACTORS)]))
    factor = yf * F.when(F.weekday("day") >= 5, F.lit(WEEKEND_FACTOR)).otherwise(F.lit(1.0))
    b = base.withColumn("factor", factor)
    orders = F.least(F.lit(DAILY_CAP), F.greatest(F.lit(1), F.floor(F.col("base") * REPEAT_RATE / 365 * F.col("factor"))))
    return b.select("day", "base", "factor", orders.cast("int").alias("orders"))


def daily_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_demand(read_table(spark, root, "shoppers"))


DAILY_DEMAND_SQL = """
WITH c AS (SELECT DISTINCT customer_id, join_date FROM shoppers),
pd AS (SELECT join_date::DATE AS day, count(*) AS n FROM c GROUP BY 1),
d AS (SELECT t.d::DATE AS day FROM range(DATE '2018-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
b AS (SELECT d.day, ((SELECT coalesce(sum(n), 0) FROM pd WHERE pd.day < DATE '2018-01-01')
                     + sum(coalesce(pd.n, 0)) OVER (ORDER BY d.day))::BIGINT AS base
      FROM d LEFT JOIN pd USING (day)),
f AS (SELECT day, base, CASE year(day) WHEN 2018 THEN 0.15 WHEN 2019 THEN 0.35 WHEN 2020 THEN 0.6 WHEN 2021 THEN 0.85
                                      WHEN 2022 THEN 1.0 ELSE 0.7 END
                        * CASE WHEN isodow(day) >= 6 THEN 1.2 ELSE 1.0 END AS factor FROM b)
SELECT day, base, factor, least(300, greatest(1, floor(base * 2.0 / 365 * factor)))::INT AS orders FROM f
"""


def top_states_by_customers_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` states (as stored) with the most distinct customer ids."""
    s = read_table(spark, root, "shoppers").where(F.col("state").isNotNull())
    per = s.groupBy("state").agg(F.countDistinct("customer_id").alias("customers"))
    return top_k(per, [F.col("customers").desc(), F.col("state").asc()], k).select("rank", "state", "customers")


TOP_STATES_BY_CUSTOMERS_SQL = """
WITH p AS (SELECT state, count(DISTINCT customer_id) AS customers FROM shoppers WHERE state IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY customers DESC, state)::INT AS rank, state, customers
FROM p ORDER BY customers DESC, state LIMIT 5
"""


def uniquify(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """Holders of one value, ordered by ``key``: the first keeps it; the k-th later one
    gets ``k`` inserted before the last '@' (appended when there is none)."""
    ranked = rank_in_group(df, [col], [key], out="__r")
    k = (F.col("__r") - 1).cast("string")
    # Position of the last '@' counted from the end; 0 when there is none.
    at = F.locate("@", F.reverse(F.col(col)))
    cut = F.length(col) - at
    local = F.substring(F.col(col), F.lit(1), cut)
    domain = F.substring(F.col(col), cut + 1, F.length(col))
    suffixed = F.when(at > 0, F.concat(local, k, domain)).otherwise(F.concat(F.col(col), k))
    return ranked.withColumn(out, F.when(F.col("__r") == 1, F.col(col)).otherwise(suffixed)).drop("__r")


def uniquify_job(spark: SparkSession, root: str) -> DataFrame:
    c = distinct_customers(read_table(spark, root, "shoppers"), "email").where(F.col("email").isNotNull())
    return uniquify(c, "customer_id", "email", "email_unique").select("customer_id", "email", "email_unique")


UNIQUIFY_SQL = """
WITH c AS (SELECT DISTINCT customer_id, email FROM shoppers WHERE email IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY customer_id) - 1 AS k,
             length(email) - strpos(reverse(email), '@') AS cut, strpos(email, '@') > 0 AS has_at FROM c)
SELECT customer_id, email,
       CASE WHEN k = 0 THEN email
            WHEN has_at THEN substr(email, 1, cut) || k::VARCHAR || substr(email, cut + 1)
            ELSE email || k::VARCHAR END AS email_unique
FROM r
"""


def attach_customer(orders: DataFrame, shoppers: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join of orders to every shopper row with their customer id (duplicate
    shopper rows multiply orders; unknown and null ids drop out).  The guest account's
    many orders are a hot key that adaptive execution splits."""
    return orders.join(shoppers.select("customer_id", *cols), "customer_id")


def attach_customer_job(spark: SparkSession, root: str) -> DataFrame:
    cur = current_orders(read_table(spark, root, "shop_orders")).select("order_id", "customer_id", "total")
    j = attach_customer(cur, read_table(spark, root, "shoppers"), ["channel", "state"])
    return j.select("order_id", "customer_id", "total", "channel", "state")


ATTACH_CUSTOMER_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT c.order_id, c.customer_id, c.total, s.channel, s.state FROM cur c JOIN shoppers s USING (customer_id)
"""


# Acquisition cost per customer by channel.
ACQUISITION_COST = {"Organic": 0.0, "Email": 5.0, "Social": 15.0, "Referral": 10.0, "Paid": 25.0}


def channel_performance(joined: DataFrame) -> DataFrame:
    """Per channel (null its own group): revenue, orders, mean order value, share of
    orders and acquisition cost."""
    per = joined.groupBy("channel").agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    all_orders = F.sum("orders").over(Window.partitionBy(F.lit(0)))
    cost = F.element_at(F.create_map(*[x for k, v in ACQUISITION_COST.items() for x in (F.lit(k), F.lit(v))]), F.col("channel"))
    return per.select(
        "channel",
        "revenue",
        "orders",
        (F.col("revenue") / F.col("orders")).alias("avg_order_value"),
        (100 * F.col("orders") / all_orders).alias("order_share_pct"),
        F.when(F.col("channel").isNotNull(), cost).cast("double").alias("acquisition_cost"),
    )


def marketing_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Revenue by acquisition channel, with the monthly trend, lifetime value and its box
    statistics, repeat and one-time shares, top ten products and low stock written as
    side tables."""
    out = out or run_dir(spark, "marketing_report")
    # Current orders feed five outputs: store them once instead of re-resolving versions.
    cur = current_orders(read_table(spark, root, "shop_orders")).select("customer_id", "order_date", "total")
    cur = materialize(spark, cur, f"{out}/current_orders")
    joined = attach_customer(cur.select("customer_id", "total"), read_table(spark, root, "shoppers"), ["channel"])
    result = channel_performance(joined)
    trend = cur.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    write_parquet(trend, f"{out}/monthly_trend")
    ltv = materialize(spark, lifetime_value(cur), f"{out}/lifetime_value")
    write_parquet(box_stats(ltv, [], "lifetime_value"), f"{out}/lifetime_value_box")
    write_parquet(buyer_types(ltv), f"{out}/repeat_rate")
    write_parquet(top_products_job(spark, root), f"{out}/top_products")
    write_parquet(low_stock_job(spark, root), f"{out}/low_stock")
    write_parquet(result, f"{out}/channels")
    return spark.read.parquet(f"{out}/channels")


MARKETING_REPORT_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
j AS (SELECT c.total, s.channel FROM cur c JOIN shoppers s USING (customer_id)),
p AS (SELECT channel, sum(total) AS revenue, count(*) AS orders FROM j GROUP BY 1)
SELECT channel, revenue, orders, revenue / orders AS avg_order_value, 100 * orders / sum(orders) OVER () AS order_share_pct,
       CASE channel WHEN 'Organic' THEN 0.0 WHEN 'Email' THEN 5.0 WHEN 'Social' THEN 15.0 WHEN 'Referral' THEN 10.0
                    WHEN 'Paid' THEN 25.0 END AS acquisition_cost
FROM p
"""


PERSON = ["first_name", "last_name", "join_date"]


def kept_ids(shoppers: DataFrame) -> DataFrame:
    """``customer_id, kept_id``: ids with equal names and joining time are one person, who
    keeps the smallest."""
    ids = shoppers.select("customer_id", *PERSON).distinct()
    return ids.select("customer_id", F.min("customer_id").over(Window.partitionBy(*PERSON)).alias("kept_id"))


def customer_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One record per person, credited with the orders of all their ids.

    A contact value is that of the smallest id that has one.  Also writes ``kept_ids``, from
    every id to the kept one, and ``orders``, the current orders under the kept ids; orders
    of unknown customers stay as they are.
    """
    out = out or run_dir(spark, "customer_merge")
    shoppers = read_table(spark, root, "shoppers")
    ids = materialize(spark, kept_ids(shoppers), f"{out}/kept_ids")
    orders = current_orders(read_table(spark, root, "shop_orders")).join(ids, "customer_id", "left")
    columns = [c for c in orders.columns if c not in ("customer_id", "kept_id")]
    kept = F.coalesce("kept_id", "customer_id").alias("customer_id")
    orders = materialize(spark, orders.select(kept, *columns), f"{out}/orders")

    def first_known(column: str):
        return F.min(F.when(F.col(column).isNotNull(), F.struct("customer_id", column)))[column].alias(column)

    people = shoppers.groupBy(*PERSON).agg(
        F.min("customer_id").alias("kept_id"),
        F.size(F.collect_set("customer_id")).cast("bigint").alias("merged_ids"),
        *[first_known(c) for c in ("email", "phone", "state")],
    )
    credit = orders.groupBy(F.col("customer_id").alias("kept_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )
    return people.join(credit, "kept_id", "left").select(
        F.col("kept_id").alias("customer_id"), "merged_ids", "email", "phone", "state",
        F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


CUSTOMER_MERGE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
p AS (SELECT first_name, last_name, join_date, min(customer_id) AS kept, count(DISTINCT customer_id) AS merged_ids,
             arg_min(email, customer_id) FILTER (WHERE email IS NOT NULL) AS email,
             arg_min(phone, customer_id) FILTER (WHERE phone IS NOT NULL) AS phone,
             arg_min(state, customer_id) FILTER (WHERE state IS NOT NULL) AS state
      FROM shoppers GROUP BY 1, 2, 3),
i AS (SELECT DISTINCT s.customer_id, p.kept FROM shoppers s JOIN p USING (first_name, last_name, join_date)),
o AS (SELECT i.kept, count(*) AS orders, sum(c.total) AS revenue FROM cur c JOIN i USING (customer_id) GROUP BY 1)
SELECT p.kept AS customer_id, merged_ids, email, phone, state,
       coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
FROM p LEFT JOIN o USING (kept)
"""


def value_scores(orders: DataFrame) -> DataFrame:
    """Each buying customer's last order, number of orders and spending, each also as a score
    from 1 to 5: the fifth of all customers above which it lies.

    A score needs the number of customers below a value.  That is a running count over
    distinct values, so equal customers score alike and no task holds all of them.
    """
    spark = orders.sparkSession
    facts = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"), F.round(F.sum("total"), 2).alias("spend")
    )
    facts = scored = materialize(spark, facts, run_dir(spark, "customer_values"))
    n = facts.count()
    for value, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("spend", "spend_score")):
        sizes = facts.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
        below = F.col("up_to") - F.col("n")
        fifths = running_total(sizes, [], [value], "n", out="up_to").select(value, (F.floor(5 * below / n) + 1).cast("int").alias(score))
        scored = scored.join(fifths, value)
    return scored.select("customer_id", "last_order", "orders", "spend", "recency_score", "frequency_score", "spend_score")


def customer_value_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return value_scores(current_orders(read_table(spark, root, "shop_orders")))


CUSTOMER_VALUE_SCORES_SQL = """
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1),
c AS (SELECT customer_id, max(order_date) AS last_order, count(*) AS orders, round(sum(total), 2) AS spend
      FROM cur WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score FROM c
"""
