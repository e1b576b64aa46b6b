"""Approximate nearest neighbours by multiprobe hashing on stable projections.

Each of a few tables projects vectors on random normal directions and cuts every
projection into cells; the cells of all directions together are a vector's bucket.  A
query does not only look into its own bucket.  Its neighbours' projections spread around
its own by a known normal law, which gives every perturbed bucket a chance to hold one;
buckets are visited from the likeliest on until the chance to have met a neighbour in the
table is high enough.  Candidates of all tables are ranked by their exact inner product.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import corpus_table, stored
from shoplens.llm.vectors import FOUND, NEIGHBOURS, is_query, matrix, padded, ranked, spread, usable_vectors

TABLES = 2
DIRECTIONS = 4
#: Width of a cell, in standard deviations of a projection.
CELL_WIDTH = 2.0
#: Chance to meet a neighbour in one table.
TABLE_SUCCESS = 0.85
#: Queries on which the distance of neighbours is measured, against all vectors.
SAMPLE_QUERIES = 64

#: Cells of a direction are numbered from -_EDGE to _EDGE; the outer ones have no end.  So
#: a table has at most 7 ** DIRECTIONS buckets, whatever the data.
_EDGE = 3
_CELLS = 2 * _EDGE + 1
#: Vectors and queries that meet in one task.
_VECTORS, _QUERIES = 16_384, 32_768
_ROWS_AT_ONCE = 512


def _normal(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(z / math.sqrt(2)))


@dataclass
class Tables:
    """Directions, offsets and cell width of each table."""

    directions: np.ndarray  # tables x components x directions
    offsets: np.ndarray  # tables x directions
    width: float

    @classmethod
    def drawn(cls, components: int, scale: float, seed: int = 5) -> Tables:
        rng = np.random.default_rng(seed)
        width = CELL_WIDTH * scale
        return cls(rng.normal(size=(TABLES, components, DIRECTIONS)), rng.uniform(0, width, (TABLES, DIRECTIONS)), width)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of every vector in every table, numbered through."""
        found = []
        for t in range(TABLES):
            cells = np.clip(np.floor((vectors @ self.directions[t] + self.offsets[t]) / self.width), -_EDGE, _EDGE)
            found.append((cells.astype(np.int64) + _EDGE) @ _CELLS ** np.arange(DIRECTIONS) + t * _CELLS**DIRECTIONS)
        return np.stack(found, 1)

    def probes(
        self, queries: np.ndarray, near: float, norm: float, sizes: np.ndarray, least: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row and bucket of every visit.  ``near``: a neighbour's component along its query;
        ``norm``: its length.  Visits go on until a table's buckets held ``least`` vectors,
        by their ``sizes``."""
        cells = np.array(list(itertools.product(range(_CELLS), repeat=DIRECTIONS)))[:, ::-1]
        length = np.linalg.norm(queries, axis=1, keepdims=True)
        spread_out = math.sqrt(max(norm * norm - near * near, 1e-12))
        for t in range(TABLES):
            middle = near * (queries / length) @ self.directions[t]
            edges = np.arange(-_EDGE + 1, _EDGE + 1)[None, None] * self.width - self.offsets[t][None, :, None]
            below = _normal((edges - middle[:, :, None]) / spread_out)
            ends = np.ones((*middle.shape, 1))
            chance = np.diff(np.concatenate([0 * ends, below, ends], 2), axis=2)  # queries x directions x cells
            total = np.ones((len(queries), len(cells)))
            for d in range(DIRECTIONS):
                total *= chance[:, d, cells[:, d]]
            order = np.argsort(-total, axis=1, kind="stable")
            met = np.cumsum(np.take_along_axis(total, order, 1), 1)
            visits = met - np.take_along_axis(total, order, 1) < TABLE_SUCCESS
            held = sizes[order + t * _CELLS**DIRECTIONS]
            visits |= np.cumsum(held, 1) - held < least
            rows, at = np.nonzero(visits)
            yield rows, order[rows, at] + t * _CELLS**DIRECTIONS


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row, ties to the first columns.

    Products of equal vectors may differ in their last bits, so near ties count as ties.
    """
    if scores.shape[1] <= k:
        return np.nonzero(np.isfinite(scores))
    last = -np.partition(-scores, k - 1, axis=1)[:, [k - 1]]
    slack = 1e-12 * np.maximum(1, np.where(np.isfinite(last), np.abs(last), 1))
    above = scores > last + slack
    tied = ~above & (scores >= last - slack)
    room = k - above.sum(1, keepdims=True)
    return np.nonzero((above | (tied & (np.cumsum(tied, 1) <= room))) & np.isfinite(scores))


def _scored(k: int):
    """Exact scores of the best candidates for the queries that visit a bucket."""

    def of_bucket(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if vectors.num_rows and queries.num_rows:
            vectors = vectors.sort_by("vec_id")
            ids, v = vectors.column("vec_id").to_numpy(), matrix(vectors)
            query_ids, q = queries.column("vec_id").to_numpy(), matrix(queries)
            for s in range(0, len(q), _ROWS_AT_ONCE):
                block, own = q[s : s + _ROWS_AT_ONCE], query_ids[s : s + _ROWS_AT_ONCE]
                scores = block @ v.T
                at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                same = ids[at] == own
                scores[np.flatnonzero(same), at[same]] = -np.inf
                rows, columns = _best(scores, k)
                parts.append((own[rows], ids[columns], np.einsum("ij,ij->i", block[rows], v[columns])))
        found = [np.concatenate(x) for x in zip(*parts)]
        return pa.table(found, names=["query_id", "vec_id", "score"])

    return of_bucket


def _neighbour_distance(vectors: DataFrame, sample: np.ndarray, k: int) -> tuple[float, float]:
    """How far the ``k``-th neighbour of a query reaches along it, and how long it is, on
    average over ``sample``, searched among all vectors."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = matrix(b)
            scores = sample @ v.T
            rows, columns = _best(scores, k + 1)
            length = np.linalg.norm(v[columns], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), b.column("vec_id").take(pa.array(columns)), pa.array(scores[rows, columns]), pa.array(length)],
                ["query_id", "vec_id", "score", "length"],
            )

    found = vectors.mapInArrow(of_batches, FOUND + ", length double")
    best = ranked(found, k + 1).select("query_id", "vec_id", "rank").join(found, ["query_id", "vec_id"])
    # A sample query is its own first neighbour.
    last = best.groupBy("query_id").agg(F.max_by("score", "rank").alias("score"), F.max_by("length", "rank").alias("length"))
    near = last.agg(F.avg("score"), F.avg("length")).first()
    return float(near[0]), float(near[1])


def nearest_neighbours(vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors found with the
    largest inner product, the query itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``; see :func:`usable_vectors` for rows that
    take no part.  Zero vectors have no direction and take none either.  Buckets with very
    many vectors are searched in parts of bounded size.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors).where(F.exists("vector", lambda x: x != 0))
    usable = stored(usable, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    facts = usable.agg(F.max(F.size("vector")), F.avg(square), F.sum(is_query().cast("int"))).first()
    if not facts[2]:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = padded(usable, facts[0])

    sample = usable.where(is_query()).orderBy(F.xxhash64("vec_id")).limit(SAMPLE_QUERIES).toPandas()
    sample = np.stack(sample["vector"])
    near, norm = _neighbour_distance(usable, sample / np.linalg.norm(sample, axis=1, keepdims=True), k)
    tables = Tables.drawn(facts[0], math.sqrt(facts[1]))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            buckets = tables.buckets(matrix(b))
            rows = pa.array(np.repeat(np.arange(len(buckets)), TABLES))
            yield pa.RecordBatch.from_arrays([pa.array(buckets.ravel()), *b.take(rows).columns], ["bucket", "vec_id", "vector"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                b = batch.slice(start, _ROWS_AT_ONCE)
                # The query itself lies in one of the buckets.
                for rows, buckets in tables.probes(matrix(b), near, norm, sizes, k + 1):
                    yield pa.RecordBatch.from_arrays([pa.array(buckets), *b.take(pa.array(rows)).columns], ["bucket", "vec_id", "vector"])

    columns = "bucket bigint, vec_id bigint, vector array<double>"
    index = stored(usable.mapInArrow(hashed, columns), "vector_buckets")
    # One row for each bucket: at most TABLES * 7 ** DIRECTIONS.
    held = index.groupBy("bucket").count().toPandas()
    sizes = np.zeros(TABLES * _CELLS**DIRECTIONS, np.int64)
    sizes[held["bucket"]] = held["count"]
    parts = F.broadcast(index.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / _VECTORS).cast("int").alias("parts")))
    blocks = facts[2] // _QUERIES + 1
    index = index.join(parts, "bucket").select(
        "bucket", spread("vec_id", F.col("parts")).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "vector",
    )
    queries = usable.where(is_query()).mapInArrow(visits, columns).join(parts, "bucket").select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), spread("vec_id", blocks).alias("block"),
        "vec_id", "vector",
    )
    keys = ["bucket", "part", "block"]
    found = index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(_scored(k), FOUND)
    return ranked(found.dropDuplicates(["query_id", "vec_id"]), k)


def corpus_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of one in twenty embeddings, among all."""
    return nearest_neighbours(corpus_table(spark, tables_dir, "embeddings"))
