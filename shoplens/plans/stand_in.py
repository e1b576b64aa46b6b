"""Stand-in data that can be shared in place of the real: orders, baskets and the active
customers of each year, drawn to resemble the shop's own.

Every draw is keyed by the row and a seed, so the same seed gives the same rows at any
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import geometric, keyed_uniform, month_start, poisson
from shoplens.operators.ranges import ranks_in_ranges
from shoplens.operators.sampling import drawn_by_weight, expand_counts, keep_share, later
from shoplens.operators.sequence import global_sequence
from shoplens.operators.versions import current_orders, distinct_lines
from shoplens.sources.storage import materialize, run_dir
from shoplens.sources.tables import read_table

SEED = 42

#: A basket's number of lines: the first success in trials of this chance, at most so many.
LINE_CHANCE, MOST_LINES = 0.3, 10
#: A line's product costs from so much to so much of what a line should.
PRICE_FROM, PRICE_TO = 0.5, 1.5
MEAN_QUANTITY = 1.5
MOST_DISCOUNT = 0.3

#: Share of a week's orders on each day, from Monday.
WEEKDAYS = [0.16, 0.15, 0.14, 0.14, 0.13, 0.15, 0.13]
OPEN_HOUR, CLOSE_HOUR = 8, 22

FIRST_YEAR, LAST_YEAR = 2018, 2024
#: Tenths of a year's active customers that are still active in the next.
KEPT_TENTHS = 7


def stand_in_baskets(orders: DataFrame, products: DataFrame, seed: int = SEED) -> DataFrame:
    """A drawn basket for each packed order with items and a positive total.

    An order's total is shared out evenly over its lines.  Each line gets a product priced
    near its share, every such product equally likely, or any product if there is none.
    Products are numbered by price, so those near a price are a range of numbers; a draw
    picks one number, and nothing is joined but the product that has it.
    """
    lines = F.least(geometric(keyed_uniform(seed, "lines", "order_id"), LINE_CHANCE), F.lit(MOST_LINES))
    sized = orders.where("item_count > 0 and total_amount > 0").select("order_id", "total_amount", lines.alias("n"))
    sized = sized.select("order_id", "n", (F.col("total_amount") / F.col("n")).alias("target"))
    ranges = sized.select("order_id", (PRICE_FROM * F.col("target")).alias("lo"), (PRICE_TO * F.col("target")).alias("hi"))
    near = ranks_in_ranges(ranges, "order_id", "lo", "hi", products, "price", "product_id")
    numbered = global_sequence(products.select("product_id", "price"), ["price", "product_id"], out="number")
    every = F.broadcast(products.agg(F.count(F.lit(1)).alias("every")))  # one row
    key = ["order_id", "line_no"]
    first = F.when(F.col("count") > 0, F.col("first")).otherwise(0)
    among = F.when(F.col("count") > 0, F.col("count")).otherwise(F.col("every"))
    drawn = (
        sized.join(near, "order_id").crossJoin(every)
        .withColumn("line_no", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .withColumn("number", first + F.floor(keyed_uniform(seed, "product", *key) * among) + 1)
    )
    quantity = F.greatest(poisson(keyed_uniform(seed, "quantity", *key), MEAN_QUANTITY), F.lit(1))
    discount = F.round(keyed_uniform(seed, "discount", *key) * MOST_DISCOUNT, 2)
    return drawn.join(numbered, "number").select(
        *key, "target", "product_id", F.col("price").alias("unit_price"), quantity.alias("quantity"), discount.alias("discount_rate")
    ).withColumn("item_total", F.col("unit_price") * F.col("quantity") * (1 - F.col("discount_rate")))


def stand_in_baskets_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return stand_in_baskets(read_table(spark, root, "packed_orders"), read_table(spark, root, "products"), seed)


def units_by_category(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """``month, category, units`` sold in ``orders`` (``order_id, month``).  Repeated lines
    count once; those of unknown products or without a positive quantity do not count."""
    once = distinct_lines(lines, "order_item_id", "order_id", "product_id", "quantity").where("quantity > 0")
    sold = once.join(orders, "order_id").groupBy("month", "product_id").agg(F.sum("quantity").alias("units"))
    return sold.join(products.select("product_id", "category"), "product_id").groupBy("month", "category").agg(F.sum("units").alias("units"))


def stand_in_orders(orders: DataFrame, lines: DataFrame, products: DataFrame, seed: int = SEED) -> DataFrame:
    """As many drawn orders each month as there are current ones: busier on some weekdays,
    and with the month's own mix of payment methods and categories."""
    current = current_orders(orders).select("order_id", month_start("order_date").alias("month"), "payment_method")
    current = materialize(orders.sparkSession, current, run_dir(orders.sparkSession, "stand_in_orders"))
    counts = current.groupBy("month").agg(F.count(F.lit(1)).alias("orders"))
    days = counts.select("month", F.explode(F.sequence("month", F.last_day("month"))).alias("day"))
    days = days.withColumn("weight", F.get(F.array(*map(F.lit, WEEKDAYS)), F.weekday("day")))
    methods = current.groupBy("month", "payment_method").agg(F.count(F.lit(1)).alias("orders"))
    units = units_by_category(current.select("order_id", "month"), lines, products)

    drawn = expand_counts(counts, "orders", "order_no")
    for tag, weights, label, weight in (
        ("day", days, "day", "weight"), ("payment_method", methods, "payment_method", "orders"), ("category", units, "category", "units")
    ):
        drawn = drawn.withColumn("u", keyed_uniform(seed, tag, "month", "order_no"))
        drawn = drawn_by_weight(drawn, "u", weights, "month", label, weight, tag).drop("u")
    minutes = F.floor(keyed_uniform(seed, "minute", "month", "order_no") * (CLOSE_HOUR - OPEN_HOUR) * 60) + OPEN_HOUR * 60
    at = later(F.col("day").cast("timestamp_ntz"), minutes * 60_000_000)
    return drawn.select("month", F.col("order_no").cast("bigint").alias("order_no"), at.alias("order_time"), "payment_method", "category")


def stand_in_orders_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return stand_in_orders(*(read_table(spark, root, name) for name in ("shop_orders", "order_lines", "products")), seed)


def yearly_active_customers(shoppers: DataFrame, seed: int = SEED) -> DataFrame:
    """``year, customer_id, is_new``: who joins in a year, and an exact share of those who
    were active in the year before.  Who is not kept does not come back.

    Each year needs the one before, so years are worked out and stored one by one.
    """
    spark = shoppers.sparkSession
    joined = F.greatest(F.year(F.min("join_date")), F.lit(FIRST_YEAR))
    customers = shoppers.groupBy("customer_id").agg(joined.alias("year"))
    folder, active = run_dir(spark, "active_customers"), None
    for year in range(FIRST_YEAR, LAST_YEAR + 1):
        now = customers.where(F.col("year") == year).select("customer_id", F.lit(True).alias("is_new"))
        if active is not None:
            kept = keep_share(active.select("customer_id"), [], "customer_id", KEPT_TENTHS, 10, seed, f"kept {year}")
            now = now.union(kept.withColumn("is_new", F.lit(False)))
        active = materialize(spark, now, f"{folder}/year={year}")
    return spark.read.parquet(folder).select(F.col("year").cast("int").alias("year"), "customer_id", "is_new")


def yearly_active_customers_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return yearly_active_customers(read_table(spark, root, "shoppers"), seed)
