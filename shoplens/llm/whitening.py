"""Whitening of embeddings: their leading principal components, each with variance one.

Components are first quantised to whole numbers.  So sums and deviations are exact, however
the rows are dealt to tasks.  Tasks add up the covariance of the rows that they hold; only
the sum, whose size is the length of a vector squared, reaches the driver, which extracts
the eigenpairs (see :mod:`shoplens.llm.eigen`).  Projecting is one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import corpus_table, stored
from shoplens.llm.eigen import leading_eigenpairs
from shoplens.llm.vectors import matrix

#: Components kept.
COMPONENTS = 32
#: A component ``c`` becomes ``floor(STEPS * c) + ORIGIN``.
STEPS, ORIGIN = 64, 1_000_000

_MOST = 2**63 - 1


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id, levels`` (longs) of the rows that take part, repeated ones included.

    Rows whose ``embedding`` is null or has a null or non-finite component take no part.
    Shorter vectors count as ending in zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite).select("vec_id", "embedding")
    size = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    levels = F.transform("embedding", lambda x: F.floor(STEPS * x.cast("double")) + ORIGIN)
    padding = F.array_repeat(F.lit(ORIGIN).cast("bigint"), F.lit(size) - F.size("embedding"))
    return usable.select("vec_id", F.concat(levels, padding).alias("levels"))


def _products(rows: DataFrame, column: str, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over ``rows`` of the outer product of each centred vector with itself."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for b in batches:
            if b.num_rows:
                z = centred(matrix(b, column))
                total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["i", "row"])

    parts = rows.select(column).mapInArrow(of_batches, "i int, row array<double>")
    cells = parts.select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    total = np.zeros((size, size))
    total[cells["i"], cells["j"]] = cells["x"]
    return total


@dataclass
class Whitening:
    """Learned from ``rows`` vectors with ``sums`` per dimension.  ``axes``: one column for
    each component, over the root of its eigenvalue; ``explained``: its share of the variance."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def deviations(self, levels: np.ndarray) -> np.ndarray:
        """``rows`` times each vector, less the sums: exact multiples of what lies off the mean."""
        if levels.size and self.rows * int(np.abs(levels).max()) > _MOST:
            raise OverflowError("vectors are too many or too long for exact deviations")
        return levels * self.rows - self.sums

    def project(self, levels: np.ndarray) -> np.ndarray:
        return self.deviations(levels) / self.rows @ self.axes


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learns from all rows of ``vectors`` (``levels``, of one length).

    Components without variance cannot be whitened and are left out, so there are fewer of
    them than asked for if the vectors do not span enough dimensions.
    """
    facts = vectors.select(F.posexplode("levels").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("x").alias("n"))
    facts = facts.toPandas().sort_values("i")
    if facts.empty:
        return Whitening(0, np.empty(0, np.int64), np.empty((0, 0)), np.empty(0))
    model = Whitening(int(facts["n"].iloc[0]), facts["s"].to_numpy(np.int64), np.empty((0, 0)), np.empty(0))
    covariance = _products(vectors, "levels", len(facts), lambda x: model.deviations(x) / model.rows) / model.rows
    values, axes = leading_eigenpairs(covariance, components)
    model.axes = axes / np.sqrt(values)
    model.explained = values / np.trace(covariance) if len(values) else values
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened``: the squared length of each vector's exact deviation,
    and its whitened components."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            levels = matrix(b, "levels")
            off = model.deviations(levels)
            if off.size and off.shape[1] * int(np.abs(off).max()) ** 2 > _MOST:
                off = off.astype(object)  # sums that do not fit into a long fail below
            size = pa.array((off * off).sum(1).tolist(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), size, pa.array(list(model.project(levels)), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "levels").mapInArrow(of_batches, f"vec_id {kind}, deviation bigint, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened ``vectors``, measured on
    all of them, differs from the identity."""
    size = model.axes.shape[1]
    if not size:
        return 0.0
    return float(np.abs(_products(vectors, "levels", size, model.project) / model.rows - np.eye(size)).max())


def corpus_whitened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each embedding and component, with the share of the variance that the
    component explains and the error of the whole whitening."""
    vectors = stored(quantised(corpus_table(spark, tables_dir, "embeddings")), "levels")
    model = fit_whitening(vectors)
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return whiten(vectors, model).select(
        "vec_id", F.lit(model.rows).cast("bigint").alias("n"), "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
