"""Seeded sampling and test-data jobs over the shop tables.

They label, sample, duplicate, blank and expand real rows repeatably: the same seed gives
the same rows at any partitioning.  None of them has a fixed expected output beyond its
distributional promise, so the tests check exact counts, key validity and tolerances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import clock_micros, keyed_uniform
from shoplens.operators import sampling
from shoplens.operators.ranges import count_at_or_below
from shoplens.operators.sequence import global_sequence
from shoplens.operators.versions import current_orders
from shoplens.plans.customers import daily_demand
from shoplens.sources.tables import read_table

SEED = 42
# Acquisition channel weights for drawn labels.
CHANNEL_WEIGHTS = {"Organic": 0.3, "Email": 0.2, "Social": 0.2, "Referral": 0.15, "Paid": 0.15}


def customer_ids(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, "shoppers").select("customer_id", *cols).distinct()


def assign_weighted_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Every distinct customer with a channel drawn from the channel weights."""
    return sampling.assign_weighted(customer_ids(spark, root), "customer_id", CHANNEL_WEIGHTS, seed, "drawn_channel")


def inject_nulls_job(spark: SparkSession, root: str, rate: float = 0.2, seed: int = SEED) -> DataFrame:
    """Every shopper row with about ``rate`` of its emails blanked, keyed by customer."""
    s = read_table(spark, root, "shoppers").select("customer_id", "email")
    return sampling.blank_at_rate(s, "email", rate, seed, ["customer_id"])


def inject_duplicates(shoppers: DataFrame, n: int = 500, rekey: bool = False, seed: int = SEED) -> DataFrame:
    """All rows unchanged plus exactly ``n`` copies of uniformly drawn rows (with
    replacement); re-keyed copies get 'D' in place of the id's first character."""
    cols = shoppers.columns
    numbered = global_sequence(shoppers, cols, out="__seq")
    population = shoppers.count()
    base = shoppers.withColumn("is_added", F.lit(False))
    if n <= 0 or population == 0:
        return base
    draws = shoppers.sparkSession.range(1, n + 1).select(F.col("id").alias("__draw"))
    added = sampling.draw_with_replacement(numbered, "__seq", population, draws, "__draw", seed, "duplicate")
    if rekey:
        added = added.withColumn("customer_id", F.concat(F.lit("D"), F.substring("customer_id", 2, 1 << 30)))
    return base.unionByName(added.select(*cols).withColumn("is_added", F.lit(True)))


def inject_duplicates_job(spark: SparkSession, root: str, n: int = 500, rekey: bool = True, seed: int = SEED) -> DataFrame:
    s = read_table(spark, root, "shoppers").select("customer_id", "first_name", "last_name", "email", "join_date")
    return inject_duplicates(s, n, rekey, seed)


def resize_sample_job(spark: SparkSession, root: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly ``n`` current orders (sampled, or all plus draws with replacement)."""
    cur = current_orders(read_table(spark, root, "shop_orders")).select("order_id")
    return sampling.exact_sample(cur, "order_id", n, seed).select("draw", "order_id")


def sample_per_group(orders: DataFrame, items: DataFrame, item_key: str, k: int, seed: int) -> DataFrame:
    """``min(k, A)`` distinct items per order, each subset equally likely (A = items)."""
    numbered = global_sequence(items.select(item_key), [item_key], out="__idx")
    size = numbered.agg(F.count(F.lit(1)).alias("__A"))
    o = orders.select("order_id").crossJoin(F.broadcast(size))
    picks = o.select(
        "order_id", F.posexplode(sampling.distinct_picks(k, F.col("__A"), seed, "pick", "order_id")).alias("p", "__i")
    )
    return picks.join(numbered, F.col("__i") == F.col("__idx")).select(
        "order_id", (F.col("p") + 1).cast("int").alias("pick"), item_key
    )


def sample_per_group_job(spark: SparkSession, root: str, k: int = 3, seed: int = SEED) -> DataFrame:
    cur = current_orders(read_table(spark, root, "shop_orders")).select("order_id")
    active = read_table(spark, root, "products").where(F.col("is_active")).select("product_id")
    return sample_per_group(cur, active, "product_id", k, seed)


def pick_eligible(orders: DataFrame, customers: DataFrame, seed: int = SEED) -> DataFrame:
    """Each order gets one customer uniformly among those joined by its order date.

    Customers are numbered in join order, so the eligible ones of an order are numbers
    1..n with n the count joined by the order time (a rank-based range count, no
    nested loop); the pick is an equi-join on a drawn number.  Orders with n = 0 drop out.
    """
    numbered = global_sequence(customers.select("customer_id", "join_date"), ["join_date", "customer_id"], out="__seq")
    q = orders.select("order_id", clock_micros("order_date").alias("t"))
    joined = customers.select("customer_id", clock_micros("join_date").alias("t"))
    n = count_at_or_below(q, "order_id", "t", joined, "t", point_key="customer_id")
    o = orders.select("order_id", "order_date").join(n, "order_id").where(F.col("count") > 0)
    pick = (F.floor(keyed_uniform(seed, "eligible", "order_id") * F.col("count")) + 1).cast("bigint")
    return o.withColumn("__pick", pick).join(numbered.select("__seq", "customer_id"), F.col("__pick") == F.col("__seq")).select(
        "order_id", "order_date", "customer_id"
    )


def pick_eligible_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    cur = current_orders(read_table(spark, root, "shop_orders")).select("order_id", "order_date")
    return pick_eligible(cur, customer_ids(spark, root, "join_date"), seed)


OPEN_HOUR, CLOSE_HOUR = 9, 21


def expand_events(plan: DataFrame, seed: int = SEED, day: str = "day", count: str = "orders") -> DataFrame:
    """One timed event per planned order: ``seq`` 1..orders within the day and a uniform
    time in [09:00, 21:00) keyed by (day, seq)."""
    e = sampling.expand_counts(plan.select(day, count), count, "seq")
    span = (CLOSE_HOUR - OPEN_HOUR) * 3600 * 1_000_000
    off = F.floor(keyed_uniform(seed, "event", day, "seq") * span).cast("bigint") + OPEN_HOUR * 3600 * 1_000_000
    ts = sampling.later(F.col(day).cast("timestamp_ntz"), off)
    return e.select(day, F.col("seq").cast("int").alias("seq"), ts.alias("ts"))


def expand_events_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return expand_events(daily_demand(read_table(spark, root, "shoppers")), seed)
