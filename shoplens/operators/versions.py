"""Version resolution for change feeds and restated reports.

Landed tables carry several versions of a record (an order's status changes, a quarter is
restated, an observation is revised) plus exact repeated rows.  These operators pick one
row per key without collecting anything: a ``row_number() == 1`` filter is planned by
Catalyst as a ``WindowGroupLimit`` that keeps only the best row per key *before* the
shuffle, so the exchange carries at most one row per key per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import nan_to_null


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[Column],
    count_as: str | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: the first in ``newest_first`` order.

    ``newest_first`` must break ties fully unless tied rows are identical copies.  With
    ``count_as`` the number of rows per key is added as that column.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    out = df.withColumn("__rn", F.row_number().over(w))
    if count_as:
        out = out.withColumn(count_as, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return out.where(F.col("__rn") == 1).drop("__rn")


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Drop exact repeated rows over ``cols`` (all columns when empty).

    Used where rows equal in their key are identical copies: grouping on every selected
    column is a hash aggregate with map-side combine, cheaper than ``dropDuplicates(key)``
    whose ``first()`` buffers force a sort-based aggregate.
    """
    return (df.select(*cols) if cols else df).distinct()


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """The current state of each order: the version with the newest ``last_updated``.

    Rows equal in (order_id, last_updated) are copies, so the choice is deterministic.
    """
    return newest_per_key(shop_orders, ["order_id"], [F.col("last_updated").desc()])


def distinct_lines(order_lines: DataFrame, *cols: str) -> DataFrame:
    """One row per ``order_item_id`` (repeated rows are exact copies).

    Rows are hash-partitioned by ``order_id`` when it is selected (else by the line id).
    That single shuffle both removes the copies (a partitioning on a subset of the
    distinct's keys satisfies it) and leaves the lines clustered for the per-order
    aggregates and order joins that follow, so those add no second shuffle of lines.
    """
    if cols and "order_item_id" not in cols:
        cols = ("order_item_id", *cols)
    selected = order_lines.select(*cols) if cols else order_lines
    key = "order_id" if "order_id" in selected.columns else "order_item_id"
    return selected.repartition(key).distinct()


def newest_vintage(obs: DataFrame) -> DataFrame:
    """One observation per (geo, series_id, obs_date): the newest vintage, NaN as null."""
    latest = newest_per_key(
        obs, ["geo", "series_id", "obs_date"], [F.col("vintage").desc()]
    )
    return latest.withColumn("value", nan_to_null("value"))
