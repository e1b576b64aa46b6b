"""Structured Streaming jobs with restart-safe, idempotent sinks.

Each job reads a landing folder of Parquet files as a stream (declared schema), keeps its
progress in a checkpoint folder, and upserts every micro-batch into a keyed table
(:mod:`shoplens.sources.keyed`).  An upsert of "newest wins" (or "earliest wins") per key
is idempotent, so a micro-batch replayed after a failure or restart neither loses nor
double-counts anything, and rows arriving late simply update their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.keyed import merge_keyed, next_version, read_keyed
from shoplens.sources.tables import schema_of

ORDER_STATE_COLUMNS = ["order_id", "customer_id", "order_date", "status", "payment_method", "total", "last_updated"]


def read_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema_of(table))
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, once: bool = False) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if not once else w.trigger(once=True)
    q = w.start()
    q.awaitTermination()
    return q


# --- order state -------------------------------------------------------------------------


def order_state_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files: int | None = None, once: bool = False) -> StreamingQuery:
    """Keep a current-state order table: per order the version with the newest
    ``last_updated``; an older version arriving later is ignored."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(
            spark, table, batch.select(*ORDER_STATE_COLUMNS), ["order_id"], [F.col("last_updated").desc()],
            "order_month", F.date_format("order_date", "yyyy-MM"),
        )

    return _run(read_stream(spark, source, "shop_orders", max_files), upsert, checkpoint, once)


def read_order_state(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, "order_month").select(*ORDER_STATE_COLUMNS)


# --- daily line revenue ------------------------------------------------------------------


def daily_revenue_stream(spark: SparkSession, source: str, lines_table: str, daily_table: str, checkpoint: str,
                         max_files: int | None = None, once: bool = False) -> StreamingQuery:
    """Keep daily line counts, units, gross revenue and discounts.

    Each micro-batch upserts its lines into a distinct-line table (repeated line ids count
    once, whenever they arrive), then recomputes only the days it touched from that table
    and upserts them into the daily table -- late lines update their own day.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("order_item_id", "quantity", "unit_price", "discount", "created_at", "last_updated")
        merge_keyed(spark, lines_table, lines, ["order_item_id"], [F.col("last_updated").desc()],
                    "line_month", F.date_format("created_at", "yyyy-MM"))
        touched = [r[0] for r in batch.select(F.to_date("created_at").alias("d")).distinct().collect()]
        months = sorted({d.strftime("%Y-%m") for d in touched if d is not None})
        stored = read_keyed(spark, lines_table, "line_month", lines.schema).where(F.col("line_month").isin(months))
        daily = (
            stored.where(F.to_date("created_at").isin(touched))
            .groupBy(F.to_date("created_at").alias("day"))
            .agg(
                F.countDistinct("order_item_id").alias("lines"),
                F.sum("quantity").cast("bigint").alias("units"),
                F.sum(F.col("unit_price") * F.col("quantity")).alias("gross"),
                F.sum(F.coalesce("discount", F.lit(0.0))).alias("discount"),
            )
            # Batch ids start anew with a new checkpoint; the table's own versions only grow.
            .withColumn("version", F.lit(next_version(spark, daily_table)).cast("bigint"))
            # A merge reads its batch several times; a row for each day is little to keep.
            .persist()
        )
        merge_keyed(spark, daily_table, daily, ["day"], [F.col("version").desc()], "day_month",
                    F.date_format("day", "yyyy-MM"))
        daily.unpersist()

    return _run(read_stream(spark, source, "order_lines", max_files), upsert, checkpoint, once)


def read_daily_revenue(spark: SparkSession, daily_table: str) -> DataFrame:
    return read_keyed(spark, daily_table, "day_month").select("day", "lines", "units", "gross", "discount")


# --- first-purchase cohorts --------------------------------------------------------------

def first_purchase_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files: int | None = None, once: bool = False, buckets: int = 16) -> StreamingQuery:
    """Keep each customer's earliest order date in a table keyed by customer; a late, earlier
    order moves the customer to the earlier cohort.

    Customers lie in ``buckets`` by their id, and a micro-batch rewrites those that it
    touches: take many more than a batch has customers, and the same number for the life
    of the table.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        firsts = (
            batch.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order"))
        )
        merge_keyed(spark, table, firsts, ["customer_id"], [F.col("first_order").asc()], "bucket",
                    F.pmod(F.xxhash64("customer_id"), F.lit(buckets)))

    return _run(read_stream(spark, source, "shop_orders", max_files), upsert, checkpoint, once)


def read_cohort_counts(spark: SparkSession, table: str) -> DataFrame:
    firsts = read_keyed(spark, table, "bucket")
    return firsts.groupBy(F.trunc(F.to_date("first_order"), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


# --- marketplace listings ----------------------------------------------------------------

LISTING_COLUMNS = ["response_id", "position", "fetched_at", "query", "item_id", "title", "price", "currency", "sold", "ended_at"]


def listing_ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files: int | None = None, once: bool = False) -> StreamingQuery:
    """Flatten landed responses to one row per listed item, keyed by (response_id,
    position), so a re-landed or replayed response is stored once."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        items = batch.select("response_id", "fetched_at", "query", F.posexplode("item_summaries").alias("pos", "it"))
        rows = items.select(
            "response_id", (F.col("pos") + 1).cast("int").alias("position"), "fetched_at", "query",
            *[F.col(f"it.{f}").alias(f) for f in ["item_id", "title", "price", "currency", "sold", "ended_at"]],
        )
        merge_keyed(spark, table, rows, ["response_id", "position"], [F.col("fetched_at").desc()], "fetch_month",
                    F.date_format("fetched_at", "yyyy-MM"))

    return _run(read_stream(spark, source, "listing_responses", max_files), upsert, checkpoint, once)


def read_listings(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, "fetch_month").select(*LISTING_COLUMNS)
