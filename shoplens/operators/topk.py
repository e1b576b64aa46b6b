"""Top-k with explicit tie-breakers.

``top_k`` is a ``TakeOrderedAndProject`` (each task keeps its own best k, the driver merges
k x tasks rows), never a full sort.  ``top_k_per_group`` filters ``row_number() <= k``,
which Catalyst plans as a ``WindowGroupLimit`` applied before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_as: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k (fewer if fewer exist)."""
    best = df.orderBy(*order).limit(k)
    # Numbering runs over the k kept rows only.
    return best.withColumn(rank_as, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_as: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_as, F.row_number().over(w).cast("int")).where(F.col(rank_as) <= k)
