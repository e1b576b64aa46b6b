"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a, b``, of one integer type).

    Local contraction: each round orders nodes by a fresh hash, merges every node into the
    first of its neighbours and itself, and goes on with the links between merged nodes.
    A round takes away a fixed share of the nodes on average, whatever the graph looks
    like, so that rounds grow with the logarithm of its size.  Rounds are stored; nothing
    but the number of links left reaches the driver.  ``component`` is some
    node of the component.
    """
    merges = []
    links = stored(links.select("a", "b").where("a != b"), "links")
    while left_over := links.count():
        turn = F.lit(len(merges))

        def ranked(c, turn=turn):
            return F.struct(F.xxhash64(turn, c).alias("order"), F.col(c).alias("node"))

        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        merged = stored(
            both.groupBy("a").agg(F.min(ranked("b")).alias("near"))
            .select(F.col("a").alias("node"), F.least(F.col("near"), ranked("a"))["node"].alias("into")),
            "merged_nodes",
            2 * left_over,
        )
        merges.append(merged)
        left, right = (merged.select(F.col("node").alias(c), F.col("into").alias(f"{c}_into")) for c in "ab")
        links = stored(
            links.join(left, "a").join(right, "b").select(F.col("a_into").alias("a"), F.col("b_into").alias("b"))
            .where("a != b").distinct(),
            "links",
            left_over,
        )
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges[0].select("node", F.col("into").alias("component"))
    for merged in merges[1:]:
        step = merged.select(F.col("node").alias("component"), "into")
        found = found.join(step, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return found
