"""Catalog jobs over ``products``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import category_key
from shoplens.operators.sequence import global_sequence
from shoplens.operators.stats import box_stats
from shoplens.operators.topk import top_k
from shoplens.sources.tables import read_table

CATEGORY_KEY_SQL = "replace(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), ' and ', ' & ')"


def low_stock_job(spark: SparkSession, root: str, threshold: int = 50) -> DataFrame:
    """Products (active or not) with stock below ``threshold``, lowest stock first."""
    p = read_table(spark, root, "products").where(F.col("stock_quantity") < threshold)
    cols = ["product_id", "name", "stock_quantity", "is_active"]
    # Range-partitioned numbering: no single-task window however large the catalog.
    numbered = global_sequence(p.select(*cols), ["stock_quantity", "product_id", "name", "is_active"], out="position")
    return numbered.select(F.col("position").cast("int").alias("position"), *cols)


LOW_STOCK_SQL = """
SELECT row_number() OVER (ORDER BY stock_quantity, product_id)::INT AS position, product_id, name, stock_quantity,
       is_active
FROM products WHERE stock_quantity < 50
"""


def catalog_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Products, active products, distinct normalised categories and price range."""
    p = read_table(spark, root, "products")
    return p.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("is_active")).alias("active"),
        F.countDistinct(category_key("category")).alias("categories"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


CATALOG_SUMMARY_SQL = f"""
SELECT count(*) AS products, count(*) FILTER (WHERE is_active) AS active,
       count(DISTINCT {CATEGORY_KEY_SQL.format(c="category")}) AS categories, min(price) AS min_price,
       max(price) AS max_price
FROM products
"""


BASE_YEAR, INFLATION, CAP_YEAR = 2018, 0.03, 2022


def index_prices(
    products: DataFrame, years=range(2018, 2025), base_year: int = BASE_YEAR, rate: float = INFLATION,
    cap_year: int = CAP_YEAR,
) -> DataFrame:
    """Each product's price in every year with simple inflation, capped at ``cap_year``."""
    ys = F.array(*[F.lit(y) for y in years])
    p = products.select("product_id", "price", F.explode(ys).alias("year"))
    factor = 1 + (F.least(F.col("year"), F.lit(cap_year)) - base_year) * rate
    return p.select("product_id", "year", "price", (F.col("price") * factor).alias("indexed_price"))


def index_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return index_prices(read_table(spark, root, "products"))


INDEX_PRICES_SQL = """
SELECT product_id, y::INT AS year, price, price * (1 + (least(y, 2022) - 2018) * 0.03) AS indexed_price
FROM products, range(2018, 2025) t(y)
"""


def box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    p = read_table(spark, root, "products").select(category_key("category").alias("category_key"), "price")
    return box_stats(p, ["category_key"], "price")


BOX_STATS_SQL = f"""
WITH p AS (SELECT {CATEGORY_KEY_SQL.format(c="category")} AS category_key, price FROM products),
q AS (SELECT category_key, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM p GROUP BY 1),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(price) FROM p WHERE p.category_key = q.category_key AND price >= q1 - 1.5 * (q3 - q1))
               AS lower_whisker,
             (SELECT max(price) FROM p WHERE p.category_key = q.category_key AND price <= q3 + 1.5 * (q3 - q1))
               AS upper_whisker
      FROM q)
SELECT category_key, n, q1, median, q3, iqr, lower_whisker, upper_whisker,
       (SELECT count(*) FROM p WHERE p.category_key = w.category_key
          AND (price < lower_whisker OR price > upper_whisker)) AS outliers
FROM w
"""
