"""Order-line reports: pricing, categories, top products, packing and invoices.

Lines are the largest table.  ``order_lines`` repeats some rows exactly, so every job
starts from one row per ``order_item_id`` (a hash aggregate over the needed columns).  The
product catalog is joined by ``product_id``; the planner broadcasts it when its measured
size is under the broadcast threshold and otherwise falls back to a sort-merge join whose
hot keys (one product sells about a tenth of all lines) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import category_key, month_start, strip_ws, with_row
from shoplens.operators.topk import top_k, top_k_per_group
from shoplens.operators.versions import current_orders, distinct_lines, distinct_rows
from shoplens.sources.storage import materialize, run_dir, write_parquet
from shoplens.sources.tables import read_table

LINES_CTE = "ln AS (SELECT DISTINCT * FROM order_lines)"
CURRENT_ORDERS_CTE = """cur AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1)"""
CATEGORY_KEY_SQL = "replace(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), ' and ', ' & ')"


def net_amount() -> F.Column:
    """Line revenue: ``unit_price * quantity - discount`` with a null discount as 0."""
    return F.col("unit_price") * F.col("quantity") - F.coalesce(F.col("discount"), F.lit(0.0))


def lines_with_products(spark: SparkSession, root: str, line_cols: list[str], product_cols: list[str], how="inner"):
    lines = distinct_lines(read_table(spark, root, "order_lines"), *line_cols)
    products = read_table(spark, root, "products").select("product_id", *product_cols)
    return lines.join(products, "product_id", how)


# --- line pricing ------------------------------------------------------------------------


def price_lines(lines: DataFrame) -> DataFrame:
    """Gross, discount (null as 0), net and discount rate (null on a zero gross)."""
    gross = F.col("unit_price") * F.col("quantity")
    disc = F.coalesce(F.col("discount"), F.lit(0.0))
    return lines.select(
        "order_item_id",
        "order_id",
        gross.alias("gross"),
        disc.alias("discount"),
        (gross - disc).alias("net"),
        F.try_divide(disc, F.when(gross != 0, gross)).alias("discount_rate"),
    )


def price_lines_job(spark: SparkSession, root: str) -> DataFrame:
    lines = distinct_lines(read_table(spark, root, "order_lines"), "order_id", "unit_price", "quantity", "discount")
    return price_lines(lines)


PRICE_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT order_item_id, order_id, unit_price * quantity AS gross, coalesce(discount, 0) AS discount,
       unit_price * quantity - coalesce(discount, 0) AS net,
       CASE WHEN unit_price * quantity <> 0 THEN coalesce(discount, 0) / (unit_price * quantity) END
         AS discount_rate
FROM ln
"""


def line_profit_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales and profit per line at catalog cost, before discount."""
    j = lines_with_products(spark, root, ["product_id", "unit_price", "quantity"], ["cost"])
    sales = F.col("unit_price") * F.col("quantity")
    return j.select(
        "order_item_id", "product_id", sales.alias("sales"), (sales - F.col("cost") * F.col("quantity")).alias("profit")
    )


LINE_PROFIT_SQL = f"""
WITH {LINES_CTE}
SELECT l.order_item_id, l.product_id, l.unit_price * l.quantity AS sales,
       l.unit_price * l.quantity - p.cost * l.quantity AS profit
FROM ln l JOIN products p USING (product_id)
"""


def enrich_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct line with product name, category and catalog price (left join)."""
    j = lines_with_products(
        spark, root, ["order_id", "product_id", "quantity", "unit_price"], ["name", "category", "price"], "left"
    )
    return j.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "name", "category", "price")


ENRICH_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price, p.name, p.category, p.price
FROM ln l LEFT JOIN products p USING (product_id)
"""


def sales_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net line revenue and distinct line count, for months with lines."""
    lines = distinct_lines(read_table(spark, root, "order_lines"), "unit_price", "quantity", "discount", "created_at")
    return lines.groupBy(month_start("created_at").alias("month")).agg(
        F.sum(net_amount()).alias("revenue"), F.countDistinct("order_item_id").alias("lines")
    )


SALES_TREND_SQL = f"""
WITH {LINES_CTE}
SELECT date_trunc('month', created_at)::DATE AS month,
       sum(unit_price * quantity - coalesce(discount, 0)) AS revenue, count(DISTINCT order_item_id) AS lines
FROM ln GROUP BY 1
"""


# --- categories --------------------------------------------------------------------------


def category_sales(lines: DataFrame) -> DataFrame:
    """Per normalised category: revenue, unit-price sum, distinct orders, mean price, lines.

    ``lines`` are distinct lines already joined to products (with ``category``).
    """
    return (
        lines.groupBy(category_key("category").alias("category_key"))
        .agg(
            F.sum(net_amount()).alias("revenue"),
            F.sum("unit_price").alias("unit_price_sum"),
            F.countDistinct("order_id").alias("orders"),
            F.avg("unit_price").alias("avg_price"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def category_sales_job(spark: SparkSession, root: str) -> DataFrame:
    j = lines_with_products(spark, root, ["order_id", "product_id", "unit_price", "quantity", "discount"], ["category"])
    return category_sales(j).orderBy(F.col("revenue").desc(), "category_key")


CATEGORY_SALES_SQL = f"""
WITH {LINES_CTE}
SELECT {CATEGORY_KEY_SQL.format(c="p.category")} AS category_key,
       sum(l.unit_price * l.quantity - coalesce(l.discount, 0)) AS revenue, sum(l.unit_price) AS unit_price_sum,
       count(DISTINCT l.order_id) AS orders, avg(l.unit_price) AS avg_price, count(*) AS lines
FROM ln l JOIN products p USING (product_id) GROUP BY 1
"""


def top_categories_by_revenue_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    j = lines_with_products(spark, root, ["product_id", "unit_price", "quantity", "discount"], ["category"])
    rev = j.groupBy(category_key("category").alias("category_key")).agg(F.sum(net_amount()).alias("revenue"))
    return top_k(rev, [F.col("revenue").desc(), F.col("category_key").asc()], k).select(
        "rank", "category_key", "revenue"
    )


TOP_CATEGORIES_BY_REVENUE_SQL = f"""
WITH {LINES_CTE},
r AS (SELECT {CATEGORY_KEY_SQL.format(c="p.category")} AS category_key,
             sum(l.unit_price * l.quantity - coalesce(l.discount, 0)) AS revenue
      FROM ln l JOIN products p USING (product_id) GROUP BY 1)
SELECT row_number() OVER (ORDER BY revenue DESC, category_key)::INT AS rank, category_key, revenue
FROM r ORDER BY revenue DESC, category_key LIMIT 10
"""


def distinct_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (category key, selling price) pairs with their distinct line count."""
    j = lines_with_products(spark, root, ["product_id", "unit_price"], ["category"])
    return j.groupBy(category_key("category").alias("category_key"), "unit_price").agg(
        F.countDistinct("order_item_id").alias("lines")
    )


DISTINCT_PRICES_SQL = f"""
SELECT {CATEGORY_KEY_SQL.format(c="p.category")} AS category_key, l.unit_price,
       count(DISTINCT l.order_item_id) AS lines
FROM order_lines l JOIN products p USING (product_id) GROUP BY 1, 2
"""


# --- products ranked by sales ------------------------------------------------------------


def top_products_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest quantity sold.  Quantities are summed per
    product before the catalog join, so only one row per product meets the catalog."""
    lines = distinct_lines(read_table(spark, root, "order_lines"), "product_id", "quantity")
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    named = per_product.join(read_table(spark, root, "products").select("product_id", "name"), "product_id")
    return top_k(named, [F.col("quantity").desc(), F.col("product_id").asc()], k).select(
        "rank", "product_id", "name", "quantity"
    )


TOP_PRODUCTS_SQL = f"""
WITH {LINES_CTE},
q AS (SELECT l.product_id, p.name, sum(l.quantity) AS quantity FROM ln l JOIN products p USING (product_id)
      GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY quantity DESC, product_id)::INT AS rank, product_id, name, quantity
FROM q ORDER BY quantity DESC, product_id LIMIT 10
"""


def top_per_group_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per month, the ``k`` most expensive catalog products sold that month."""
    lines = read_table(spark, root, "order_lines").select("product_id", month_start("created_at").alias("month"))
    sold = lines.distinct().join(read_table(spark, root, "products").select("product_id", "price"), "product_id")
    return top_k_per_group(sold, ["month"], [F.col("price").desc(), F.col("product_id").asc()], k).select(
        "month", "rank", "product_id", "price"
    )


TOP_PER_GROUP_SQL = """
WITH s AS (SELECT DISTINCT date_trunc('month', l.created_at)::DATE AS month, p.product_id, p.price
           FROM order_lines l JOIN products p USING (product_id)),
r AS (SELECT month, row_number() OVER (PARTITION BY month ORDER BY price DESC, product_id)::INT AS rank,
             product_id, price FROM s)
SELECT * FROM r WHERE rank <= 10
"""


# --- packing and invoices ----------------------------------------------------------------


def pack_orders(lines: DataFrame, cancelled: DataFrame) -> DataFrame:
    """One row per order from its distinct catalog-joined lines.

    Totals, line count, quantity, mean discount rate, sorted distinct categories and the
    basket text ``sku(xqty)|...`` in ``order_item_id`` order.  ``cancelled`` lists the
    order ids whose current status is cancelled: their figures are 0 and texts ''.
    """
    gross = F.col("unit_price") * F.col("quantity")
    disc = F.coalesce(F.col("discount"), F.lit(0.0))
    rate = F.when(gross != 0, disc / gross).otherwise(F.lit(0.0))
    token = F.concat(F.col("sku"), F.lit("(x"), F.col("quantity").cast("string"), F.lit(")"))
    packed = lines.groupBy("order_id").agg(
        F.sum(gross - disc).alias("total_amount"),
        F.count(F.lit(1)).cast("int").alias("item_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.avg(rate).alias("avg_discount"),
        F.array_join(F.array_sort(F.collect_set(strip_ws("category"))), ", ").alias("product_categories"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("order_item_id", token.alias("t")))), lambda s: s["t"]),
            "|",
        ).alias("products_list"),
    )
    flagged = packed.join(cancelled.select("order_id", F.lit(True).alias("__c")), "order_id", "left")
    c = F.coalesce(F.col("__c"), F.lit(False))
    return flagged.select(
        "order_id",
        F.when(c, 0.0).otherwise(F.col("total_amount")).alias("total_amount"),
        F.when(c, 0).otherwise(F.col("item_count")).cast("int").alias("item_count"),
        F.when(c, 0).otherwise(F.col("total_quantity")).cast("bigint").alias("total_quantity"),
        F.when(c, 0.0).otherwise(F.col("avg_discount")).alias("avg_discount"),
        F.when(c, "").otherwise(F.col("product_categories")).alias("product_categories"),
        F.when(c, "").otherwise(F.col("products_list")).alias("products_list"),
    )


def pack_orders_job(spark: SparkSession, root: str) -> DataFrame:
    lines = lines_with_products(
        spark, root, ["order_id", "product_id", "unit_price", "quantity", "discount"], ["sku", "category"]
    )
    cancelled = current_orders(read_table(spark, root, "shop_orders")).where(F.col("status") == "cancelled")
    return pack_orders(lines, cancelled.select("order_id"))


PACK_ORDERS_SQL = f"""
WITH {LINES_CTE}, {CURRENT_ORDERS_CTE},
j AS (SELECT l.*, p.sku, p.category FROM ln l JOIN products p USING (product_id)),
g AS (SELECT order_id,
             sum(unit_price * quantity - coalesce(discount, 0)) AS total_amount,
             count(*)::INT AS item_count, sum(quantity)::BIGINT AS total_quantity,
             avg(CASE WHEN unit_price * quantity <> 0 THEN coalesce(discount, 0) / (unit_price * quantity) ELSE 0 END)
               AS avg_discount,
             array_to_string(list_sort(list_distinct(list(regexp_replace(category, '^\\s+|\\s+$', '', 'g')))), ', ')
               AS product_categories,
             string_agg(sku || '(x' || quantity::VARCHAR || ')', '|' ORDER BY order_item_id) AS products_list
      FROM j GROUP BY 1)
SELECT g.order_id,
       CASE WHEN c.status = 'cancelled' THEN 0.0 ELSE total_amount END AS total_amount,
       CASE WHEN c.status = 'cancelled' THEN 0 ELSE item_count END::INT AS item_count,
       CASE WHEN c.status = 'cancelled' THEN 0 ELSE total_quantity END::BIGINT AS total_quantity,
       CASE WHEN c.status = 'cancelled' THEN 0.0 ELSE avg_discount END AS avg_discount,
       CASE WHEN c.status = 'cancelled' THEN '' ELSE product_categories END AS product_categories,
       CASE WHEN c.status = 'cancelled' THEN '' ELSE products_list END AS products_list
FROM g LEFT JOIN cur c USING (order_id)
"""


TAX_RATE, FREE_SHIPPING_OVER, SHIPPING_FEE, ORDER_DISCOUNT_RATE = 0.08, 50.0, 4.99, 0.1


def invoice_totals(lines: DataFrame, flagged: DataFrame) -> DataFrame:
    """Recompute invoices from lines: subtotal, 8% tax, 4.99 shipping unless the subtotal
    exceeds 50, 10% off for flagged orders; the total uses unrounded parts.

    Money is summed as exact decimal cents, so the result (and its rounding of half
    cents) does not depend on the order in which tasks add up the lines.
    """
    cents = "decimal(18,2)"
    net = F.col("unit_price").cast(cents) * F.col("quantity") - F.coalesce(F.col("discount").cast(cents), F.lit(0).cast(cents))
    sub = lines.groupBy("order_id").agg(F.sum(net).alias("subtotal"))
    j = sub.join(flagged.select("order_id", F.lit(True).alias("__f")), "order_id", "left")
    s = F.col("subtotal")
    tax = s * F.lit(TAX_RATE).cast("decimal(4,2)")
    shipping = F.when(s > FREE_SHIPPING_OVER, F.lit(0).cast(cents)).otherwise(F.lit(SHIPPING_FEE).cast(cents))
    od = F.when(F.coalesce(F.col("__f"), F.lit(False)), s * F.lit(ORDER_DISCOUNT_RATE).cast("decimal(4,2)")).otherwise(
        F.lit(0).cast(cents)
    )
    return j.select(
        "order_id",
        F.round(s, 2).cast("double").alias("subtotal"),
        F.round(tax, 2).cast("double").alias("tax"),
        shipping.cast("double").alias("shipping"),
        F.round(od, 2).cast("double").alias("order_discount"),
        F.round(s + tax + shipping - od, 2).cast("double").alias("total"),
    )


def invoice_totals_job(spark: SparkSession, root: str) -> DataFrame:
    lines = distinct_lines(read_table(spark, root, "order_lines"), "order_id", "unit_price", "quantity", "discount")
    flagged = current_orders(read_table(spark, root, "shop_orders")).where(F.col("discount") > 0)
    return invoice_totals(lines, flagged.select("order_id"))


INVOICE_TOTALS_SQL = f"""
WITH {LINES_CTE}, {CURRENT_ORDERS_CTE},
s AS (SELECT order_id,
             sum(unit_price::DECIMAL(18,2) * quantity - coalesce(discount::DECIMAL(18,2), 0)) AS subtotal
      FROM ln GROUP BY 1),
f AS (SELECT s.*, coalesce(c.discount > 0, false) AS flagged FROM s LEFT JOIN cur c USING (order_id))
SELECT order_id, round(subtotal, 2)::DOUBLE AS subtotal, round(subtotal * 0.08, 2)::DOUBLE AS tax,
       CASE WHEN subtotal > 50 THEN 0.0 ELSE 4.99 END::DOUBLE AS shipping,
       round(CASE WHEN flagged THEN subtotal * 0.10 ELSE 0 END, 2)::DOUBLE AS order_discount,
       round(subtotal + subtotal * 0.08 + CASE WHEN subtotal > 50 THEN 0.00 ELSE 4.99 END
             - CASE WHEN flagged THEN subtotal * 0.10 ELSE 0 END, 2)::DOUBLE AS total
FROM f
"""


# --- headline figures --------------------------------------------------------------------


def kpi_summary(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Headline figures in one row.  ``orders`` are current orders; ``lines`` distinct
    lines.  Each part is a one-row aggregate; they are combined on a constant key."""
    cust = shoppers.agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("customer_rows")
    )
    o = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.sum("total").alias("revenue"),
        F.avg(F.when(F.col("status") == "completed", F.col("total"))).alias("aov_completed"),
    )
    ln = lines.join(orders.select("order_id"), "order_id", "left_semi").agg(
        F.countDistinct("order_item_id").alias("n_lines")
    )
    one = F.lit(1).alias("__k")
    j = cust.select("*", one).join(o.select("*", one), "__k").join(ln.select("*", one), "__k")
    return j.select(
        "customers",
        "customer_rows",
        "orders",
        "completed",
        "cancelled",
        "revenue",
        F.try_divide(F.col("revenue"), F.col("orders")).alias("aov_all"),
        "aov_completed",
        F.try_divide(F.col("orders"), F.col("customer_rows")).alias("orders_per_customer"),
        F.try_divide(F.col("revenue"), F.col("customer_rows")).alias("revenue_per_customer"),
        F.try_divide(F.col("n_lines"), F.col("orders")).alias("lines_per_order"),
    )


def kpi_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi_summary(
        read_table(spark, root, "shoppers"),
        current_orders(read_table(spark, root, "shop_orders")),
        read_table(spark, root, "order_lines").select("order_item_id", "order_id"),
    )


KPI_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
c AS (SELECT count(DISTINCT customer_id) AS customers, count(*) AS customer_rows FROM shoppers),
o AS (SELECT count(*) AS orders, count(*) FILTER (WHERE status = 'completed') AS completed,
             count(*) FILTER (WHERE status = 'cancelled') AS cancelled, sum(total) AS revenue,
             avg(total) FILTER (WHERE status = 'completed') AS aov_completed FROM cur),
l AS (SELECT count(DISTINCT order_item_id) AS n FROM order_lines WHERE order_id IN (SELECT order_id FROM cur))
SELECT customers, customer_rows, orders, completed, cancelled, revenue, revenue / orders AS aov_all,
       aov_completed, orders / customer_rows AS orders_per_customer, revenue / customer_rows AS revenue_per_customer,
       n / orders AS lines_per_order
FROM c, o, l
"""


# --- canonical star schema ---------------------------------------------------------------

CANONICAL_LINES = (
    "order_id string, line_no int, order_item_id bigint, product_id string, quantity int, "
    "unit_price decimal(18,2), discount_rate decimal(9,4)"
)


def checked_lines(lines: DataFrame, order_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """``lines`` with the ``reason`` for which a line's keys do not resolve, null if they do."""
    known_o = order_ids.select("order_id").distinct().withColumn("__o", F.lit(True))
    known_p = product_ids.select("product_id").distinct().withColumn("__p", F.lit(True))
    tagged = lines.join(known_o, "order_id", "left").join(known_p, "product_id", "left")
    reason = F.concat_ws(
        ",",
        F.when(F.col("__o").isNull(), F.lit("unknown order")),
        F.when(F.col("__p").isNull(), F.lit("unknown product")),
    )
    return tagged.withColumn("reason", F.nullif(reason, F.lit(""))).drop("__o", "__p")


def canonical_lines(kept: DataFrame) -> DataFrame:
    """Order lines in canonical types: ``line_no`` numbers an order's lines by
    ``order_item_id``, money is decimal(18,2) and the discount a rate decimal(9,4)."""
    gross = F.col("unit_price") * F.col("quantity")
    rate = F.when(F.col("discount").isNull(), F.lit(0.0)).when(gross != 0, F.round(F.col("discount") / gross, 4))
    w = Window.partitionBy("order_id").orderBy("order_item_id")
    return kept.select(
        "order_id",
        F.row_number().over(w).cast("int").alias("line_no"),
        "order_item_id",
        F.col("product_id").cast("string").alias("product_id"),
        "quantity",
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
        rate.cast("decimal(9,4)").alias("discount_rate"),
    )


def canonical_customers(shoppers: DataFrame) -> DataFrame:
    return shoppers.select(
        "customer_id",
        F.concat_ws(" ", "first_name", "last_name").alias("name"),
        "email",
        "phone",
        F.upper(strip_ws("state")).alias("region"),
        "channel",
        F.col("join_date").alias("joined_at"),
        F.col("first_order_date").alias("first_order_at"),
        "loyalty_score",
    ).distinct()


def canonical_products(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").cast("string").alias("product_id"),
        "name",
        strip_ws("category").alias("category"),
        F.col("price").cast("decimal(18,2)").alias("price"),
        F.col("cost").cast("decimal(18,2)").alias("cost"),
        "stock_quantity",
        "is_active",
    )


def canonical_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "customer_id",
        F.col("order_date").alias("ordered_at"),
        "status",
        "payment_method",
        F.col("total").cast("decimal(18,2)").alias("total"),
    )


def canonical_star_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the raw shop tables with declared schemas (a missing column fails the read)
    into canonical customers, products, current orders and lines; lines with an unknown
    order or product go to a quarantine table.  Returns the canonical lines as written."""
    out = out or run_dir(spark, "canonical_star_load")
    shoppers = read_table(spark, root, "shoppers")
    products = read_table(spark, root, "products")
    orders = read_table(spark, root, "shop_orders")
    lines = distinct_lines(read_table(spark, root, "order_lines"))
    write_parquet(canonical_customers(shoppers), f"{out}/customers")
    write_parquet(canonical_products(products), f"{out}/products")
    write_parquet(canonical_orders(current_orders(orders)), f"{out}/orders")
    # Both outputs come from one stored check, so that lines are joined once.
    checked = materialize(spark, checked_lines(lines, orders, products), f"{out}/checked_order_lines")
    write_parquet(checked.where("reason is not null"), f"{out}/quarantine_order_lines")
    write_parquet(canonical_lines(checked.where("reason is null")), f"{out}/order_lines")
    return spark.read.parquet(f"{out}/order_lines")


CANONICAL_STAR_LOAD_SQL = f"""
WITH {LINES_CTE},
k AS (SELECT * FROM ln WHERE order_id IN (SELECT order_id FROM shop_orders)
                         AND product_id IN (SELECT product_id FROM products))
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id)::INT AS line_no, order_item_id,
       product_id::VARCHAR AS product_id, quantity, unit_price::DECIMAL(18,2) AS unit_price,
       (CASE WHEN discount IS NULL THEN 0
             WHEN unit_price * quantity <> 0 THEN round(discount / (unit_price * quantity), 4) END)::DECIMAL(9,4)
         AS discount_rate
FROM k
"""


def bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that some order holds both of: how many orders do, how many hold
    each, and how much likelier that is than by chance (``lift``).

    Repeated lines and quantities do not matter: lines are shuffled once, as the set of
    products in each order, which serves the counts of products and of pairs.  Pairs leave an
    order's sorted products one by one and are counted before they are shuffled; there are
    never more counts than pairs of catalog products.
    """
    baskets = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("products"))
    orders = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    every = distinct_rows(lines, "order_id").agg(F.count("order_id").alias("every"))
    several = baskets.where(F.size("products") > 1).select(F.array_sort("products").alias("products"))
    first = several.select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    for side in "ab":
        counted = counted.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_both") * F.col("every") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return with_row(counted, every).select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(read_table(spark, root, "order_lines").select("order_id", "product_id"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM h GROUP BY 1),
b AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both
      FROM h x JOIN h y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, c.orders AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM order_lines) / (a.orders::DOUBLE * c.orders) AS lift
FROM b JOIN n a ON product_a = a.product_id JOIN n c ON product_b = c.product_id
"""
