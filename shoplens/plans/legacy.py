"""Reports over the legacy storefront export, whose baskets are packed in text.

``packed_orders.products_list`` holds ``SKU(xQTY)`` tokens joined by '|'.  Unpacking is a
``posexplode`` of the split text with a regular expression per token, all inside the JVM.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import category_key, money_text, month_start, with_row
from shoplens.operators import stats
from shoplens.operators.ranges import count_in_ranges
from shoplens.operators.topk import top_k
from shoplens.plans.orders import cohort_retention, monthly_metrics, value_counts
from shoplens.sources.storage import materialize, run_dir, write_parquet
from shoplens.sources.tables import read_table

# A good basket token: an upper-case letter-and-digit sku, then '(x', digits, ')'.
TOKEN_RE = r"^([A-Z0-9]+)\(x([0-9]+)\)$"
NUMERIC_COLS = ["total_amount", "item_count", "total_quantity", "avg_discount"]
TEXT_COLS = ["status", "payment_method"]


def explode_basket(orders: DataFrame, packed: str = "products_list", keep: list[str] | None = None) -> DataFrame:
    """One row per good token: (order_id, 1-based position, sku, quantity, *keep).

    Empty and null baskets and malformed tokens give no rows.
    """
    keep = keep or []
    pieces = orders.select("order_id", *keep, F.posexplode(F.split(F.col(packed), r"\|")).alias("pos", "tok"))
    good = pieces.where(F.col("tok").rlike(TOKEN_RE))
    return good.select(
        "order_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        *keep,
        F.regexp_extract("tok", TOKEN_RE, 1).alias("sku"),
        F.regexp_extract("tok", TOKEN_RE, 2).try_cast("int").alias("quantity"),
    )


def explode_basket_job(spark: SparkSession, root: str) -> DataFrame:
    return explode_basket(read_table(spark, root, "packed_orders"))


EXPLODE_BASKET_SQL = """
WITH t AS (SELECT order_id, unnest(string_split(products_list, '|')) AS tok,
                  generate_subscripts(string_split(products_list, '|'), 1) AS position
           FROM packed_orders WHERE products_list IS NOT NULL)
SELECT order_id, position::INT AS position, regexp_extract(tok, '^([A-Z0-9]+)\\(x([0-9]+)\\)$', 1) AS sku,
       regexp_extract(tok, '^([A-Z0-9]+)\\(x([0-9]+)\\)$', 2)::INT AS quantity
FROM t WHERE regexp_full_match(tok, '^([A-Z0-9]+)\\(x([0-9]+)\\)$')
"""


def priced_basket_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Unpacked lines priced at catalog price; lines of unknown skus keep null product
    fields.  The order's mean discount rate applies to every line."""
    lines = explode_basket(orders, keep=["customer_id", "order_date", "status", "avg_discount"])
    cat = products.select("sku", "product_id", "category", F.col("price").alias("unit_price"))
    j = lines.join(cat, "sku", "left")
    gross = F.col("unit_price") * F.col("quantity")
    disc = gross * F.col("avg_discount")
    return j.select(
        "order_id", "position", "customer_id", "order_date", "status", "sku", "quantity", "product_id", "category",
        "unit_price", gross.alias("gross"), disc.alias("discount"), (gross - disc).alias("net"),
    )


ORDER_REPORT_SQL = """
WITH t AS (SELECT o.*, unnest(string_split(products_list, '|')) AS tok,
                  generate_subscripts(string_split(products_list, '|'), 1) AS position
           FROM packed_orders o WHERE products_list IS NOT NULL),
l AS (SELECT order_id, position::INT AS position, customer_id, order_date, status, avg_discount,
             regexp_extract(tok, '^([A-Z0-9]+)\\(x([0-9]+)\\)$', 1) AS sku,
             regexp_extract(tok, '^([A-Z0-9]+)\\(x([0-9]+)\\)$', 2)::INT AS quantity
      FROM t WHERE regexp_full_match(tok, '^([A-Z0-9]+)\\(x([0-9]+)\\)$'))
SELECT l.order_id, l.position, l.customer_id, l.order_date, l.status, l.sku, l.quantity, p.product_id, p.category,
       p.price AS unit_price, p.price * l.quantity AS gross, p.price * l.quantity * l.avg_discount AS discount,
       p.price * l.quantity - p.price * l.quantity * l.avg_discount AS net
FROM l LEFT JOIN products p USING (sku)
"""


def order_report_tables(lines: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """The side tables of the order report, from priced lines and the legacy orders."""
    headers = orders.select("order_id", "customer_id", "order_date", F.col("total_amount").alias("total"))
    cats = (
        lines.where(F.col("category").isNotNull())
        .groupBy(category_key("category").alias("category_key"))
        .agg(
            F.sum("net").alias("revenue"),
            F.sum("unit_price").alias("unit_price_sum"),
            F.countDistinct("order_id").alias("orders"),
            F.avg("unit_price").alias("avg_price"),
        )
    )
    headline = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.avg("total_amount").alias("avg_order_value"),
        F.countDistinct("customer_id").alias("customers"),
    )
    return {
        "monthly_metrics": monthly_metrics(headers),
        "cohort_retention": cohort_retention(headers),
        "category_revenue": cats,
        "top_categories": top_k(cats, [F.col("revenue").desc(), F.col("category_key").asc()], 10),
        "headline": headline,
    }


def order_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unpack legacy orders into catalog-priced lines, store them, and derive the
    monthly, cohort, category, top-ten and headline tables from the stored lines."""
    out = out or run_dir(spark, "order_report")
    orders = read_table(spark, root, "packed_orders")
    lines = materialize(spark, priced_basket_lines(orders, read_table(spark, root, "products")), f"{out}/lines")
    for name, df in order_report_tables(lines, orders).items():
        write_parquet(df, f"{out}/{name}")
    return lines


def order_value_stats(orders: DataFrame, value: str = "total_amount") -> DataFrame:
    """n, mean, exact median and 99th percentile, and outlier bound max(p99, 3 * mean)."""
    s = with_row(
        orders.agg(F.count(value).alias("orders"), F.avg(value).alias("mean")),
        stats.exact_quantiles(orders, [], value, [0.5, 0.99]).select("q"),
    )
    return s.select(
        "orders",
        "mean",
        F.col("q")[0].alias("median"),
        F.col("q")[1].alias("p99"),
        F.greatest(F.col("q")[1], 3 * F.col("mean")).alias("outlier_bound"),
    )


def order_value_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return order_value_stats(read_table(spark, root, "packed_orders"))


ORDER_VALUE_STATS_SQL = """
SELECT count(total_amount) AS orders, avg(total_amount) AS mean, quantile_cont(total_amount, 0.5) AS median,
       quantile_cont(total_amount, 0.99) AS p99,
       greatest(quantile_cont(total_amount, 0.99), 3 * avg(total_amount)) AS outlier_bound
FROM packed_orders
"""


def dashboard_kpis(orders: DataFrame, shoppers: DataFrame, currency: str = "€") -> DataFrame:
    """The four headline figures; money as text like '€1,093.03'."""
    o = orders.agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("rev"))
    c = shoppers.agg(F.countDistinct("customer_id").alias("total_customers"))
    j = c.crossJoin(o)
    return j.select(
        "total_customers",
        "total_orders",
        money_text(F.coalesce(F.col("rev"), F.lit(0.0)), currency).alias("total_revenue"),
        money_text(F.try_divide(F.col("rev"), F.col("total_orders")), currency).alias("avg_order_value"),
    )


def dashboard_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order dashboard: monthly trend, status shares and order-value statistics as
    tables, and the four headline figures as one JSON object."""
    out = out or run_dir(spark, "dashboard_report")
    orders = read_table(spark, root, "packed_orders")
    trend = orders.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    write_parquet(trend, f"{out}/monthly_trend")
    write_parquet(value_counts(orders, "status"), f"{out}/status_shares")
    write_parquet(order_value_stats(orders), f"{out}/order_value_stats")
    kpis = dashboard_kpis(orders, read_table(spark, root, "shoppers"))
    row = kpis.first()
    doc = json.dumps(row.asDict(), ensure_ascii=False)
    # One small JSON document; the figures are a single aggregated row.
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/metrics_json")
    return kpis


DASHBOARD_REPORT_SQL = """
WITH o AS (SELECT count(*) AS total_orders, sum(total_amount) AS rev FROM packed_orders),
c AS (SELECT count(DISTINCT customer_id) AS total_customers FROM shoppers)
SELECT total_customers, total_orders, '€' || format('{:,.2f}', round(rev, 2)) AS total_revenue,
       '€' || format('{:,.2f}', round(rev / total_orders, 2)) AS avg_order_value
FROM c, o
"""


def describe_table_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_table(read_table(spark, root, "packed_orders"), NUMERIC_COLS, TEXT_COLS)


DESCRIBE_TABLE_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{c}' AS column_name, s.stat, s.v AS num_value, NULL::VARCHAR AS text_value FROM (
  SELECT unnest([{{'stat': 'count', 'v': count({c})::DOUBLE}}, {{'stat': 'mean', 'v': avg({c})}},
                 {{'stat': 'std', 'v': stddev_samp({c})}}, {{'stat': 'min', 'v': min({c})::DOUBLE}},
                 {{'stat': '25%', 'v': quantile_cont({c}, 0.25)}}, {{'stat': '50%', 'v': quantile_cont({c}, 0.5)}},
                 {{'stat': '75%', 'v': quantile_cont({c}, 0.75)}}, {{'stat': 'max', 'v': max({c})::DOUBLE}}],
                recursive := true) FROM packed_orders) s"""
        for c in NUMERIC_COLS
    ]
    + [
        f"""SELECT * FROM (
  WITH f AS (SELECT {c} AS v, count(*) AS n FROM packed_orders WHERE {c} IS NOT NULL GROUP BY 1),
  t AS (SELECT v, n FROM f ORDER BY n DESC, v LIMIT 1)
  SELECT '{c}', 'count', (SELECT sum(n) FROM f)::DOUBLE, NULL::VARCHAR
  UNION ALL SELECT '{c}', 'unique', (SELECT count(*) FROM f)::DOUBLE, NULL
  UNION ALL SELECT '{c}', 'top', NULL, (SELECT v FROM t)
  UNION ALL SELECT '{c}', 'freq', (SELECT n FROM t)::DOUBLE, NULL)"""
        for c in TEXT_COLS
    ]
)


def correlation_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(read_table(spark, root, "packed_orders"), NUMERIC_COLS)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
       THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS corr,
  regr_count({b}, {a})::BIGINT AS pairs FROM packed_orders"""
    for a in NUMERIC_COLS
    for b in NUMERIC_COLS
)


def histogram_job(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    return stats.histograms(read_table(spark, root, "packed_orders"), ["total_amount"], bins).drop("column_name")


HISTOGRAM_SQL = """
WITH v AS (SELECT total_amount AS x FROM packed_orders WHERE total_amount IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
k AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 30))::INT + 1, 30) END AS bin
      FROM v, b),
c AS (SELECT bin, count(*) AS n FROM k GROUP BY 1)
SELECT s.bin::INT AS bin, lo + (s.bin - 1) * CASE WHEN hi = lo THEN 0 ELSE (hi - lo) / 30 END AS bin_lo,
       lo + s.bin * CASE WHEN hi = lo THEN 0 ELSE (hi - lo) / 30 END AS bin_hi, coalesce(n, 0)::BIGINT AS count
FROM range(1, 31) s(bin) CROSS JOIN b LEFT JOIN c ON c.bin = s.bin
"""


def density_curve_job(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    return stats.density_curve(read_table(spark, root, "packed_orders"), "total_amount", points)


DENSITY_CURVE_SQL = """
WITH v AS (SELECT total_amount AS x FROM packed_orders WHERE total_amount IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT p::INT AS point, CASE WHEN p = 200 THEN lo + 199 * ((hi - lo) / 199) ELSE lo + (p - 1) * ((hi - lo) / 199) END AS gx,
             n, sd * pow(n, -0.2) AS h FROM range(1, 201) t(p), s WHERE n >= 2 AND sd > 0)
SELECT point, gx AS x, sum(exp(-0.5 * ((gx - x) / h) * ((gx - x) / h)) / sqrt(2 * pi())) / (n * h) AS density
FROM g, v GROUP BY point, gx, n, h
"""


def match_price_band(orders: DataFrame, products: DataFrame, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Per order with items: target = total / items, and how many catalog products are
    priced within [low * target, high * target]; with none, all products and a flag."""
    o = orders.where(F.col("item_count") > 0).select(
        "order_id", (F.col("total_amount") / F.col("item_count")).alias("target")
    )
    q = o.select("order_id", "target", (low * F.col("target")).alias("lo"), (high * F.col("target")).alias("hi"))
    counts = count_in_ranges(q, "order_id", "lo", "hi", products, "price")
    total = products.agg(F.count(F.lit(1)).alias("__all"))
    j = o.join(counts, "order_id", "left")
    j = j.crossJoin(F.broadcast(total))
    m = F.coalesce(F.col("count"), F.lit(0))
    return j.select(
        "order_id",
        "target",
        F.when(m == 0, F.col("__all")).otherwise(m).cast("bigint").alias("matching"),
        (m == 0).alias("fallback"),
    )


def match_price_band_job(spark: SparkSession, root: str) -> DataFrame:
    return match_price_band(read_table(spark, root, "packed_orders"), read_table(spark, root, "products"))


MATCH_PRICE_BAND_SQL = """
WITH o AS (SELECT order_id, total_amount / item_count AS target FROM packed_orders WHERE item_count > 0),
m AS (SELECT o.order_id, count(p.price) AS n FROM o LEFT JOIN products p
      ON p.price >= 0.5 * o.target AND p.price <= 1.5 * o.target GROUP BY 1)
SELECT o.order_id, o.target, CASE WHEN n = 0 THEN (SELECT count(*) FROM products) ELSE n END::BIGINT AS matching,
       n = 0 AS fallback
FROM o JOIN m USING (order_id)
"""
