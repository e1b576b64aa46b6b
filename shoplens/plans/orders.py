"""Order-header reports over the ``shop_orders`` change feed.

Most reports run on *current orders* -- the newest version of each order -- and group by
calendar month.  Every grouping starts with a partial (map-side) aggregate, so a hot key
such as the shared guest-checkout account is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import clock_micros, month_ordinal, month_start, ordinal_to_month
from shoplens.operators.calendar import month_spine
from shoplens.operators.sequence import global_sequence
from shoplens.operators.stats import exact_quantiles
from shoplens.operators.versions import current_orders
from shoplens.sources.keyed import merge_keyed, read_keyed
from shoplens.sources.storage import materialize, run_dir, write_parquet
from shoplens.sources.tables import read_table

CURRENT_ORDERS_CTE = """cur AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1)"""


def load_current_orders(spark: SparkSession, root: str) -> DataFrame:
    return current_orders(read_table(spark, root, "shop_orders"))


# --- cohorts -----------------------------------------------------------------------------


def customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) pairs of orders with a customer.  This bounds every
    customer -- the guest account included -- to one row per month before any later
    per-customer step."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying in each later calendar month.

    Cells without buyers are absent (never 0).  All statuses count.
    """
    cm = customer_months(orders).withColumn("m", month_ordinal("month"))
    # The cohort is a per-customer minimum; after the distinct above a customer has at
    # most one row per month, so this window's partitions stay small even for hot keys.
    w = Window.partitionBy("customer_id")
    cells = (
        cm.withColumn("cohort_m", F.min("m").over(w))
        .groupBy("cohort_m", (F.col("m") - F.col("cohort_m")).cast("int").alias("cohort_index"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_m")
    )
    return (
        cells.withColumn("cohort_size", size)
        .select(
            ordinal_to_month("cohort_m").alias("cohort_month"),
            "cohort_index",
            "customers",
            "cohort_size",
            (F.col("customers") / F.col("cohort_size")).alias("retention"),
        )
    )


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(read_table(spark, root, "shop_orders"))


COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
           FROM shop_orders WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
cells AS (
  SELECT c.cohort_month,
         ((year(m.month) * 12 + month(m.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)))::INT
           AS cohort_index,
         count(*) AS customers
  FROM m JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, cohort_index, customers,
       max(CASE WHEN cohort_index = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
       customers / max(CASE WHEN cohort_index = 0 THEN customers END) OVER (PARTITION BY cohort_month)
         AS retention
FROM cells
"""


def assign_cohort(orders: DataFrame) -> DataFrame:
    """Tag each order with its customer's first-purchase month and the months since.

    The first month is an aggregate joined back, not a window over orders: a window would
    put every order of a hot customer into one task.  Both sides are stored first, so that
    the join shuffles each itself and adaptive execution can split a hot customer.
    """
    spark, out = orders.sparkSession, run_dir(orders.sparkSession, "assign_cohort")
    o = orders.where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", month_start("order_date").alias("order_month")
    )
    o = materialize(spark, o, f"{out}/orders")
    first = o.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    first = materialize(spark, first, f"{out}/first_months")
    return o.join(first, "customer_id").select(
        "order_id",
        "customer_id",
        "order_month",
        "cohort_month",
        (month_ordinal("order_month") - month_ordinal("cohort_month")).cast("int").alias("cohort_index"),
    )


def assign_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_cohort(load_current_orders(spark, root))


ASSIGN_COHORT_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (SELECT order_id, customer_id, date_trunc('month', order_date)::DATE AS order_month
      FROM cur WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(order_month) AS cohort_month FROM o GROUP BY 1)
SELECT order_id, customer_id, order_month, cohort_month,
       ((year(order_month) * 12 + month(order_month)) - (year(cohort_month) * 12 + month(cohort_month)))::INT
         AS cohort_index
FROM o JOIN f USING (customer_id)
"""


# --- monthly and yearly figures ----------------------------------------------------------


def monthly_metrics(orders: DataFrame, unique_orders: bool = True) -> DataFrame:
    """Per month with orders: orders, revenue, mean order value, distinct customers.

    With ``unique_orders`` (one row per order, as for current orders) orders are counted
    as rows, leaving a single distinct aggregate (customers); two distinct aggregates
    would make Spark expand every row three-fold before the shuffle.
    """
    n_orders = F.count(F.lit(1)) if unique_orders else F.countDistinct("order_id")
    return (
        orders.groupBy(month_start("order_date").alias("month"))
        .agg(
            n_orders.alias("orders"),
            F.sum("total").alias("revenue"),
            F.countDistinct("customer_id").alias("customers"),
        )
        .select("month", "orders", "revenue", (F.col("revenue") / F.col("orders")).alias("avg_order_value"), "customers")
    )


def monthly_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_metrics(load_current_orders(spark, root))


MONTHLY_METRICS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT order_id) AS orders,
       sum(total) AS revenue, sum(total) / count(DISTINCT order_id) AS avg_order_value,
       count(DISTINCT customer_id) AS customers
FROM cur GROUP BY 1
"""


def resample_count(
    orders: DataFrame, start: dt.date = dt.date(2018, 1, 1), end: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Distinct orders per month labelled by month end, zero-filled over [start, end]."""
    counts = (
        orders.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.date_add(F.lit(end), 1)))
        .groupBy(F.last_day("order_date").alias("month_end"))
        .agg(F.countDistinct("order_id").alias("orders"))
    )
    spine = month_spine(orders.sparkSession, start, end).select(F.last_day("month").alias("month_end"))
    return spine.join(counts, "month_end", "left").select(
        "month_end", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")
    )


def resample_count_job(spark: SparkSession, root: str) -> DataFrame:
    return resample_count(read_table(spark, root, "shop_orders").select("order_id", "order_date"))


RESAMPLE_COUNT_SQL = """
WITH months AS (SELECT last_day(m::DATE) AS month_end
                FROM range(DATE '2018-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
c AS (SELECT last_day(order_date::DATE) AS month_end, count(DISTINCT order_id) AS orders
      FROM shop_orders WHERE order_date >= DATE '2018-01-01' AND order_date < DATE '2025-01-01' GROUP BY 1)
SELECT month_end, coalesce(orders, 0)::BIGINT AS orders FROM months LEFT JOIN c USING (month_end)
"""


def yearly_stats(orders: DataFrame) -> DataFrame:
    """Per year plus an overall row (year null): count, sum and mean rounded to cents."""
    return (
        orders.rollup(F.year("order_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("s"), F.avg("total").alias("a"))
        .select("year", "orders", F.round("s", 2).alias("revenue"), F.round("a", 2).alias("avg_order_value"))
    )


def yearly_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_stats(load_current_orders(spark, root))


YEARLY_STATS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT year(order_date)::INT AS year, count(*) AS orders, round(sum(total), 2) AS revenue,
       round(avg(total), 2) AS avg_order_value
FROM cur GROUP BY ROLLUP (year(order_date))
"""


def seasonal_profile(orders: DataFrame) -> DataFrame:
    """Mean monthly revenue per month of the year over the years that have orders."""
    monthly = orders.groupBy(
        F.year("order_date").alias("y"), F.month("order_date").alias("month_number")
    ).agg(F.sum("total").alias("revenue"))
    return monthly.groupBy("month_number").agg(
        F.avg("revenue").alias("avg_revenue"), F.count(F.lit(1)).alias("years")
    )


def seasonal_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_profile(load_current_orders(spark, root))


SEASONAL_PROFILE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
m AS (SELECT year(order_date) AS y, month(order_date)::INT AS month_number, sum(total) AS revenue
      FROM cur GROUP BY 1, 2)
SELECT month_number, avg(revenue) AS avg_revenue, count(*) AS years FROM m GROUP BY 1
"""


# --- customers as buyers -----------------------------------------------------------------


def lifetime_value(orders: DataFrame) -> DataFrame:
    """Total spend and order count per buying customer."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total").alias("lifetime_value"), F.count(F.lit(1)).alias("orders"))
    )


def lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    return lifetime_value(load_current_orders(spark, root))


LIFETIME_VALUE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT customer_id, sum(total) AS lifetime_value, count(*) AS orders
FROM cur WHERE customer_id IS NOT NULL GROUP BY 1
"""


def repeat_rate(orders: DataFrame) -> DataFrame:
    """:func:`buyer_types` of the customers in ``orders``, whose rows may repeat an order."""
    per_buyer = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return buyer_types(per_buyer)


def buyer_types(buyers: DataFrame) -> DataFrame:
    """Share of ``buyers`` with more than one of their ``orders`` ('repeat') and exactly one
    ('one-time'), in percent of all buyers.  Both rows are always present."""
    counts = buyers.agg(
        F.count_if(F.col("orders") > 1).alias("repeat"), F.count_if(F.col("orders") == 1).alias("one_time")
    )
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("repeat").alias("buyer_type"), F.col("repeat").alias("customers")),
                F.struct(F.lit("one-time").alias("buyer_type"), F.col("one_time").alias("customers")),
            )
        ).alias("r"),
        (F.col("repeat") + F.col("one_time")).alias("buyers"),
    )
    return rows.select(
        "r.buyer_type", "r.customers", F.try_divide(100 * F.col("r.customers"), F.col("buyers")).alias("pct")
    )


def repeat_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_rate(read_table(spark, root, "shop_orders").select("customer_id", "order_id"))


REPEAT_RATE_SQL = """
WITH b AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM shop_orders
           WHERE customer_id IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) FILTER (WHERE n > 1) AS r, count(*) FILTER (WHERE n = 1) AS o FROM b)
SELECT 'repeat' AS buyer_type, r AS customers, 100.0 * r / (r + o) AS pct FROM t
UNION ALL
SELECT 'one-time', o, 100.0 * o / (r + o) FROM t
"""


# --- shares and frequencies --------------------------------------------------------------


def value_counts(df: DataFrame, column: str, count_name: str = "orders") -> DataFrame:
    """Frequency and share of each non-null value of ``column`` (compared as stored)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    # The aggregated table has one row per distinct value; an unpartitioned window over it
    # only ever sees that small table.
    total = F.sum(count_name).over(Window.partitionBy(F.lit(1)))
    return counts.select(column, count_name, (F.col(count_name) / total).alias("share"))


def value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(load_current_orders(spark, root), "payment_method")


VALUE_COUNTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT payment_method, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM cur WHERE payment_method IS NOT NULL GROUP BY 1
"""


def share_of_total(df: DataFrame, keys: list[str], label: str, count_name: str = "orders") -> DataFrame:
    """Count per (keys, label) and each label's share of its keys' total (sums to 1)."""
    counts = df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(*keys))
    return counts.withColumn("share", F.col(count_name) / total)


def share_of_total_job(spark: SparkSession, root: str) -> DataFrame:
    o = load_current_orders(spark, root).select(month_start("order_date").alias("month"), "status")
    return share_of_total(o, ["month"], "status")


SHARE_OF_TOTAL_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT date_trunc('month', order_date)::DATE AS month, status, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('month', order_date)::DATE) AS share
FROM cur GROUP BY 1, 2
"""


# --- look-ups and calendar fields --------------------------------------------------------


def preview(df: DataFrame, order: list, n: int = 5, number_as: str = "row_no") -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1 (a top-n, not a full sort)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(number_as, F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)))


def preview_orders_job(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    cur = load_current_orders(spark, root)
    out = preview(cur, [F.col("order_date").asc(), F.col("order_id").asc()], n)
    return out.select("row_no", "order_id", "customer_id", "order_date", "status", "payment_method", "total")


PREVIEW_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT row_number() OVER (ORDER BY order_date, order_id)::INT AS row_no, order_id, customer_id, order_date,
       status, payment_method, total
FROM cur ORDER BY order_date, order_id LIMIT 5
"""


def calendar_features(df: DataFrame, time_col: str) -> DataFrame:
    """Calendar fields of ``time_col``: year, month, quarter, English month and day names,
    '2018Q1' and '2018-01' labels and weekday with Monday = 0."""
    t = F.col(time_col)
    return df.withColumns(
        {
            "year": F.year(t),
            "month": F.month(t),
            "quarter": F.quarter(t),
            "month_name": F.date_format(t, "MMMM"),
            "month_abbr": F.date_format(t, "MMM"),
            "quarter_label": F.format_string("%04dQ%d", F.year(t), F.quarter(t)),
            "year_month": F.date_format(t, "yyyy-MM"),
            "weekday": F.weekday(t),
            "day_name": F.date_format(t, "EEEE"),
        }
    )


def calendar_features_job(spark: SparkSession, root: str) -> DataFrame:
    o = read_table(spark, root, "shop_orders").select("order_id", "order_date").distinct()
    return calendar_features(o, "order_date")


CALENDAR_FEATURES_SQL = """
SELECT DISTINCT order_id, order_date, year(order_date)::INT AS year, month(order_date)::INT AS month,
       quarter(order_date)::INT AS quarter, strftime(order_date, '%B') AS month_name,
       strftime(order_date, '%b') AS month_abbr,
       year(order_date)::VARCHAR || 'Q' || quarter(order_date)::VARCHAR AS quarter_label,
       strftime(order_date, '%Y-%m') AS year_month, (isodow(order_date) - 1)::INT AS weekday,
       strftime(order_date, '%A') AS day_name
FROM shop_orders
"""


# --- scaling and ids ---------------------------------------------------------------------

RAMP_FROM, RAMP_TO = 3438.0, 3860.0
RAMP_START, RAMP_END = dt.date(2022, 7, 1), dt.date(2023, 4, 1)
RAMP_DAYS, DAYS_PER_MONTH = 273, 30.44


def ramp_scale(
    monthly: DataFrame,
    value: str = "revenue",
    s0: float = RAMP_FROM,
    s1: float = RAMP_TO,
    start: dt.date = RAMP_START,
    end: dt.date = RAMP_END,
    days: int = RAMP_DAYS,
) -> DataFrame:
    """Divide a monthly value by a divisor moving linearly from ``s0`` to ``s1``.

    ``s0`` before ``start``; ``s1`` from ``end``; in transition month i (``start`` = 0) the
    divisor is ``s0 + (s1 - s0) * min(i / (days / 30.44), 1)``.  Result rounded to 2.
    """
    m = month_ordinal("month")
    i = m - month_ordinal(F.lit(start))
    phase = (
        F.when(F.col("month") < F.lit(start), "first")
        .when(F.col("month") >= F.lit(end), "second")
        .otherwise("transition")
    )
    divisor = (
        F.when(phase == "first", F.lit(s0))
        .when(phase == "second", F.lit(s1))
        .otherwise(F.lit(s0) + (s1 - s0) * F.least(i / (days / DAYS_PER_MONTH), F.lit(1.0)))
    )
    return monthly.withColumn("phase", phase).withColumn("divisor", divisor).withColumn(
        "scaled", F.round(F.col(value) / F.col("divisor"), 2)
    )


def ramp_scale_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scaled revenue of every month; also writes ``phase_totals``, its total per phase."""
    out = out or run_dir(spark, "ramp_scale")
    monthly = load_current_orders(spark, root).groupBy(month_start("order_date").alias("month")).agg(
        F.sum("total").alias("revenue")
    )
    scaled = ramp_scale(monthly).select("month", "revenue", "phase", "divisor", "scaled")
    scaled = materialize(spark, scaled, f"{out}/months")
    write_parquet(phase_totals(scaled), f"{out}/phase_totals")
    return scaled


def phase_totals(scaled: DataFrame) -> DataFrame:
    """Total of the scaled value per phase."""
    return scaled.groupBy("phase").agg(F.sum("scaled").alias("scaled_total"), F.count(F.lit(1)).alias("months"))


RAMP_SCALE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
m AS (SELECT date_trunc('month', order_date)::DATE AS month, sum(total) AS revenue FROM cur GROUP BY 1),
p AS (SELECT *, CASE WHEN month < DATE '2022-07-01' THEN 'first'
                     WHEN month >= DATE '2023-04-01' THEN 'second' ELSE 'transition' END AS phase,
             (year(month) * 12 + month(month)) - (2022 * 12 + 7) AS i FROM m),
d AS (SELECT *, CASE phase WHEN 'first' THEN 3438.0 WHEN 'second' THEN 3860.0
                ELSE 3438.0 + (3860.0 - 3438.0) * least(i / (273 / 30.44), 1.0) END AS divisor FROM p)
SELECT month, revenue, phase, divisor, round(revenue / divisor, 2) AS scaled FROM d
"""


def assign_ids(
    df: DataFrame, order: list[str], month_col: str, prefix: str = "ORD", width: int = 8
) -> DataFrame:
    """Gap-free sequence numbers in the total order ``order``, globally and per month.

    The global number comes from :func:`global_sequence` (range partitioning, no
    single-task window).  Months are contiguous in the order, so the month number is
    the global number minus the count of all earlier months, taken from a per-month
    count table whose size is bounded by the calendar span.
    """
    seq = global_sequence(df, order)
    month_counts = df.groupBy(F.col(month_col).alias("__m")).agg(F.count(F.lit(1)).alias("__mn"))
    before = Window.orderBy("__m").rowsBetween(Window.unboundedPreceding, -1)
    month_off = month_counts.select("__m", F.coalesce(F.sum("__mn").over(before), F.lit(0)).alias("__moff"))
    return (
        seq.join(F.broadcast(month_off), F.col(month_col) == F.col("__m"))
        .withColumn("month_seq", (F.col("seq") - F.col("__moff")).cast("bigint"))
        .withColumn("new_id", F.concat(F.lit(prefix), F.format_string(f"%0{width}d", F.col("seq"))))
        .drop("__m", "__moff")
    )


def assign_ids_job(spark: SparkSession, root: str) -> DataFrame:
    cur = load_current_orders(spark, root).select(
        "order_id", "order_date", month_start("order_date").alias("month")
    )
    out = assign_ids(cur, ["order_date", "order_id"], "month")
    return out.select("order_id", "seq", "new_id", "month_seq")


ASSIGN_IDS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, row_number() OVER (ORDER BY order_date, order_id) AS seq,
       'ORD' || lpad(row_number() OVER (ORDER BY order_date, order_id)::VARCHAR, 8, '0') AS new_id,
       row_number() OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date, order_id) AS month_seq
FROM cur
"""


# --- approximate one-pass figures --------------------------------------------------------


def approx_quantiles(df: DataFrame, value: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles in one pass (Greenwald-Khanna sketch merged across tasks);
    rank error at most ``1 / accuracy`` of the count."""
    q = df.agg(F.percentile_approx(value, list(probs), accuracy).alias("q"))
    return q.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("v")))
    ).select(F.col("col.p").alias("p"), F.col("col.v").alias("value"))


def approx_order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantiles(load_current_orders(spark, root), "total")


def approx_distinct_per_group(df: DataFrame, group: F.Column, value: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct counts per group: fixed memory per group, mergeable across
    tasks, exact for small counts."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(f"{value}_est"))


def approx_monthly_customers_job(spark: SparkSession, root: str) -> DataFrame:
    o = read_table(spark, root, "shop_orders").where(F.col("customer_id").isNotNull())
    return approx_distinct_per_group(o, month_start("order_date").alias("month"), "customer_id").withColumnRenamed(
        "customer_id_est", "customers_est"
    )


# --- combining sources -------------------------------------------------------------------


def union_sources(frames: dict[str, DataFrame]) -> DataFrame:
    """Append tables tagged by source name; missing columns are null, duplicates kept."""
    out = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias("source"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def union_sources_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["order_id", "customer_id", "order_date", "status", "payment_method", "total"]
    shop = load_current_orders(spark, root).select(*cols)
    legacy = read_table(spark, root, "packed_orders").select(
        *cols[:-1], F.col("total_amount").alias("total")
    )
    return union_sources({"shop": shop, "legacy": legacy}).select("source", *cols)


UNION_SOURCES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT 'shop' AS source, order_id, customer_id, order_date, status, payment_method, total FROM cur
UNION ALL
SELECT 'legacy', order_id, customer_id, order_date, status, payment_method, total_amount FROM packed_orders
"""


# --- current state of the change feed ----------------------------------------------------

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "payment_method", "subtotal", "tax", "shipping",
    "discount", "total", "created_at", "last_updated",
]


def merge_order_versions(spark: SparkSession, table: str, batch: DataFrame) -> int:
    """Upsert order versions into a keyed table: the newest ``last_updated`` per order
    wins.  All versions of an order share its order date, so the table is partitioned by
    order month and a batch rewrites only the months it touches."""
    return merge_keyed(
        spark, table, batch.select(*ORDER_COLUMNS), ["order_id"], [F.col("last_updated").desc()],
        "order_month", F.date_format("order_date", "yyyy-MM"),
    )


def orders_current_state(spark: SparkSession, root: str, table: str | None = None, batches: int = 3) -> DataFrame:
    """Merge the change feed in ``batches`` batches of mixed age (so older versions arrive
    after newer ones) and return the current-state table."""
    table = table or f"{run_dir(spark, 'orders_current_state')}/table"
    feed = read_table(spark, root, "shop_orders")
    bucket = F.pmod(F.xxhash64("order_id", "last_updated"), F.lit(batches))
    for b in range(batches):
        merge_order_versions(spark, table, feed.where(bucket == b))
    return read_keyed(spark, table, "order_month").select(*ORDER_COLUMNS)


ORDERS_CURRENT_STATE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT {", ".join(ORDER_COLUMNS)} FROM cur
"""


def fulfilment_times(feed: DataFrame) -> DataFrame:
    """Per month, how long orders took from processing to shipping, and on to delivery, in
    days, with exact medians and 90th percentiles.

    An order reaches a status with the first version that shows it.  The month is that of
    the order's date in its newest version.
    """
    def reached(status: str) -> F.Column:
        return F.min(F.when(F.col("status") == status, clock_micros("last_updated"))).alias(status)

    orders = feed.groupBy("order_id").agg(
        month_start(F.max_by("order_date", "last_updated")).alias("month"), *map(reached, ("processing", "shipped", "delivered"))
    )
    steps = {"ship": ("processing", "shipped"), "deliver": ("shipped", "delivered")}
    times = orders.select(
        "month", F.explode(F.array(*[F.struct(F.lit(k).alias("step"), ((F.col(b) - F.col(a)) / 86_400e6).alias("days")) for k, (a, b) in steps.items()])).alias("t")
    ).select("month", "t.*").where("days >= 0")
    quantiles = exact_quantiles(times, ["month", "step"], "days", [0.5, 0.9])

    def of(step: str, value: F.Column) -> F.Column:
        return F.max(F.when(F.col("step") == step, value))

    return quantiles.groupBy("month").agg(*[
        column
        for step, (_, count) in steps.items()
        for column in (
            F.coalesce(of(step, F.col("n")), F.lit(0)).cast("bigint").alias(count),
            of(step, F.col("q")[0]).alias(f"median_days_to_{step}"),
            of(step, F.col("q")[1]).alias(f"p90_days_to_{step}"),
        )
    ])


def order_fulfilment_times_job(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment_times(read_table(spark, root, "shop_orders"))


ORDER_FULFILMENT_TIMES_SQL = """
WITH o AS (SELECT order_id, date_trunc('month', arg_max(order_date, last_updated))::DATE AS month,
                  epoch_us(min(last_updated) FILTER (WHERE status = 'processing')) AS p,
                  epoch_us(min(last_updated) FILTER (WHERE status = 'shipped')) AS s,
                  epoch_us(min(last_updated) FILTER (WHERE status = 'delivered')) AS d FROM shop_orders GROUP BY 1),
t AS (SELECT month, CASE WHEN s >= p THEN (s - p) / 86400e6 END AS ship, CASE WHEN d >= s THEN (d - s) / 86400e6 END AS deliver FROM o)
SELECT month, count(ship) AS shipped, quantile_cont(ship, 0.5) AS median_days_to_ship, quantile_cont(ship, 0.9) AS p90_days_to_ship,
       count(deliver) AS delivered, quantile_cont(deliver, 0.5) AS median_days_to_deliver, quantile_cont(deliver, 0.9) AS p90_days_to_deliver
FROM t GROUP BY month HAVING count(ship) + count(deliver) > 0
"""
