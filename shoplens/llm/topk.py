"""Exact top-k search over shards of vectors, each with its own k-d tree.

A shard's vectors are split at the median of their widest component until the leaves are
small; every leaf keeps the tight box around its vectors.  A box bounds the inner product
of a query with anything inside, so a query takes the leaves from the best bound on and
stops when no bound reaches its k-th best score.  Queries search their own shard first and
carry the k-th score found there to all others, which then start with a bar to pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import corpus_table, stored
from shoplens.llm.vectors import FOUND, NEIGHBOURS, is_query, matrix, padded, ranked, spread, usable_vectors

#: Components are multiplied by this and rounded down, which makes all scores whole numbers.
SCALE = 64

#: Vectors of a shard, and queries that search it in one task.
_SHARD_ROWS, _QUERIES = 8_192, 8_192
_LEAF_ROWS = 256


def leaves(values: np.ndarray, leaf_rows: int = _LEAF_ROWS) -> list[np.ndarray]:
    """Rows of each leaf, from median splits on the component with the widest range."""
    open_nodes, done = [np.arange(len(values))], []
    while open_nodes:
        rows = open_nodes.pop()
        inside = values[rows]
        widest = int(np.argmax(inside.max(0) - inside.min(0)))
        if len(rows) <= leaf_rows:
            done.append(rows)
            continue
        half = len(rows) // 2
        order = np.argpartition(inside[:, widest], half)
        open_nodes += [rows[order[:half]], rows[order[half:]]]
    return done


class _Best:
    """The ``k`` best candidates of each query so far, and the score to reach."""

    def __init__(self, bar: np.ndarray, k: int):
        self.bar, self.k = bar.copy(), k
        self.rows, self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def add(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        rows, ids, scores = (np.concatenate(x) for x in zip((self.rows, self.ids, self.scores), *found))
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = rank == self.k - 1
        self.bar[rows[last]] = np.maximum(self.bar[rows[last]], scores[last])
        keep = rank < self.k
        self.rows, self.ids, self.scores = rows[keep], ids[keep], scores[keep]


def search_shard(ids: np.ndarray, values: np.ndarray, own: np.ndarray, queries: np.ndarray, bar: np.ndarray, k: int) -> _Best:
    """The ``k`` best of one shard for each query, among those that reach its ``bar``."""
    best, nodes = _Best(bar, k), leaves(values)
    low, high = np.stack([values[n].min(0) for n in nodes]), np.stack([values[n].max(0) for n in nodes])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    first, width = 0, 1
    while first < len(nodes):
        # The next leaves of every query, taken together for queries that share one.
        turn = order[:, first : first + width]
        open_ = np.take_along_axis(bounds, turn, 1) >= best.bar[:, None]
        if not open_.any():
            break
        at, column = np.nonzero(open_)
        leaf = turn[at, column]
        by_leaf = np.argsort(leaf, kind="stable")
        at, leaf = at[by_leaf], leaf[by_leaf]
        ends = np.append(np.flatnonzero(np.diff(leaf)) + 1, len(leaf))
        scored = []
        for start, end in zip(np.append(0, ends), ends):
            rows, inside = at[start:end], nodes[leaf[start]]
            scores = queries[rows] @ values[inside].T
            r, c = np.nonzero((scores >= best.bar[rows][:, None]) & (ids[inside][None] != own[rows][:, None]))
            scored.append((rows[r], ids[inside][c], scores[r, c]))
        best.add(scored)
        first, width = first + width, width * 2
    return best


def _searched(k: int):
    def of_shard(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=["query_id", "vec_id", "score"])
        own = queries.column("vec_id").to_numpy()
        best = search_shard(
            vectors.column("vec_id").to_numpy(), matrix(vectors), own, matrix(queries), queries.column("bar").to_numpy(), k
        )
        return pa.table([own[best.rows], best.ids, best.scores], names=["query_id", "vec_id", "score"])

    return of_shard


def top_k(vectors: DataFrame, k: int = NEIGHBOURS, scale: float = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the largest
    inner product of whole-number components ``floor(scale * x)``, the query left out.

    ``vectors`` has ``vec_id`` and ``embedding``; see :func:`usable_vectors` for rows that
    take no part.  Scores are exact up to 2 ** 53.  Every query meets every shard, in
    blocks of bounded size.
    """
    usable = stored(usable_vectors(vectors, lambda x: F.floor(x * scale).cast("double")), "whole_vectors")
    facts = usable.agg(F.max(F.size("vector")), F.count(F.lit(1)), F.sum(is_query().cast("int"))).first()
    if not facts[2]:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    shards, blocks = -(-facts[1] // _SHARD_ROWS), facts[2] // _QUERIES + 1
    usable = padded(usable, facts[0]).withColumn("shard", spread("vec_id", shards))
    queries = usable.where(is_query()).select(*[F.col(c).alias(c) for c in usable.columns])

    at_home = queries.withColumn("bar", F.lit(float("-inf")))
    home = usable.groupBy("shard").cogroup(at_home.groupBy("shard")).applyInArrow(_searched(k), FOUND)
    home = stored(home, "home_shard_neighbours")
    bars = home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("bar"))

    others = F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array("shard"))
    away = (
        queries.join(bars.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        .select(
            F.explode(others).alias("shard"), spread("vec_id", blocks).alias("block"), "vec_id", "vector",
            F.coalesce("bar", F.lit(float("-inf"))).alias("bar"),
        )
    )
    # Queries have columns of their own, as both sides come from one table.
    index = usable.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["shard", "block"]
    found = index.groupBy(*keys).cogroup(away.groupBy(*keys)).applyInArrow(_searched(k), FOUND)
    return ranked(home.union(found), k).withColumn("score", F.col("score").cast("bigint"))


def corpus_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact nearest neighbours of one in twenty embeddings, among all, on whole numbers."""
    return top_k(corpus_table(spark, tables_dir, "embeddings"))
