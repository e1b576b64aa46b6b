"""What the vector searches share: usable vectors, blocks of bounded size, the final ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Neighbours returned for each query.
NEIGHBOURS = 20
#: Every vector whose id is divisible by this is a query.
QUERY_EVERY = 20

FOUND = "query_id bigint, vec_id bigint, score double"


def usable_vectors(vectors: DataFrame, component=lambda x: x) -> DataFrame:
    """``vec_id, vector`` (doubles, each passed through ``component``) of the rows that can
    be compared.

    Rows take no part whose id or vector is null, or whose vector is empty or has a null or
    non-finite component.  Of rows repeated with one id, the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .select("vec_id", F.transform("embedding", lambda x: component(x.cast("double"))).alias("vector"))
    )


def is_query() -> Column:
    return F.col("vec_id") % QUERY_EVERY == 0


def padded(vectors: DataFrame, size: int) -> DataFrame:
    """Shorter vectors end in zeros, so that all have ``size`` components."""
    return vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))


def matrix(table: pa.Table | pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """One row for each vector of an Arrow table."""
    values = table.column(column)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def spread(key: str, parts: Column | int) -> Column:
    """A stable part number for ``key``, below ``parts``."""
    return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts) if isinstance(parts, int) else parts).cast("int")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of every query: highest score first, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
