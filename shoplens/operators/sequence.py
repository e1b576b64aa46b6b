"""Gap-free numbering without a single-task window.

``row_number()`` over a whole table, or over a group that holds a third of all rows, runs
in one task.  Here rows are range-partitioned on the full (unique) ordering key, which
spreads even a hot group over many tasks; each row's position within its sorted range
partition comes from ``monotonically_increasing_id`` (partition index in the upper 31
bits), and a per-partition count table gives every partition its offset.  A rank within
a group is the global sequence minus the group's first sequence number.

The rows and the per-partition counts must see the same range partitions, but Spark
samples range bounds anew (with a different seed) each time a range shuffle is
evaluated.  So the sorted range partitions are written once with ``checkpoint()`` (to the
shared checkpoint folder) and both the counts and the rows read that stored copy, which
keeps its partitions and their order, also when executors are lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.storage import ensure_checkpoint_dir, materialize, run_dir

_LOW_BITS = 33


def _range_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _range_partitioned(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` range-partitioned on ``order`` (a total order), each partition sorted, and
    checkpointed: every later read sees the same partitions in the same order."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(_range_partitions(df), *order).sortWithinPartitions(*order)
    return ranged.checkpoint(eager=True)


def global_sequence(df: DataFrame, order: Sequence[str], out: str = "seq") -> DataFrame:
    """Number rows 1..n in ``order`` (which must be a total order)."""
    ranged = (
        _range_partitioned(df, order)
        .withColumn("__id", F.monotonically_increasing_id())
        .withColumn("__pid", F.shiftright("__id", _LOW_BITS))
    )
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per range partition: a table bounded by the partition count.
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    pos = F.col("__id").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (
        ranged.join(F.broadcast(offsets), "__pid")
        .withColumn(out, (F.col("__off") + pos + 1).cast("bigint"))
        .drop("__id", "__pid", "__off")
    )


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "rank") -> DataFrame:
    """Number rows 1.. within each group of ``keys`` in ``order``, skew-safe.

    The group's first global sequence number is a partial aggregate joined back.  It is
    stored first, so that the join shuffles both sides itself and adaptive execution can
    split hot keys.
    """
    seq = global_sequence(df, [*keys, *order], out="__seq")
    first = seq.groupBy(*keys).agg(F.min("__seq").alias("__first"))
    first = materialize(df.sparkSession, first, run_dir(df.sparkSession, "rank_in_group"))
    return seq.join(first, list(keys)).withColumn(out, (F.col("__seq") - F.col("__first") + 1).cast("bigint")).drop(
        "__seq", "__first"
    )


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str, out: str = "cum") -> DataFrame:
    """Running sum of ``weight`` within each group of ``keys`` in ``order`` (unique within
    a group), skew-safe.

    Rows are range-partitioned on ``keys + order``, so a hot group spans many partitions.
    Each (partition, group) piece gets a local running sum (a window over that piece) and
    an offset: the group's total in earlier partitions, from a table bounded by
    partitions + groups.
    """
    ranged = _range_partitioned(df, [*keys, *order]).withColumn("__pid", F.spark_partition_id())
    piece = ["__pid", *keys]
    totals = ranged.groupBy(*piece).agg(F.sum(weight).alias("__pt"))
    by_group = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("__pid")
    renamed = [F.col(c).alias(f"__o{i}") for i, c in enumerate(piece)]
    offsets = totals.select(
        *renamed, F.coalesce(F.sum("__pt").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off")
    )
    local = F.sum(weight).over(
        Window.partitionBy(*piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cond = [F.col(c).eqNullSafe(F.col(f"__o{i}")) for i, c in enumerate(piece)]
    return (
        ranged.withColumn("__local", local)
        .join(offsets, cond)
        .select(*df.columns, (F.col("__off") + F.col("__local")).alias(out))
    )
