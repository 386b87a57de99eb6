"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import spread_join, written


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` (node, other) with the least of the node and its neighbours."""
    least = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return spread_join(edges, least, ["node"], F.col("other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge table (node, other) of longs;
    the component is its smallest node.

    Alternates two rewrites that keep components as they are: each node links
    its larger neighbours to its smallest one, then its smaller neighbours and
    itself. Edges end as stars around the smallest nodes after a number of
    rounds that grows with the logarithm of the graph. A hub's edges are spread
    over tasks. Each round is a table in the shared work folder.
    """
    edges = written(
        edges.where("node != other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct(),
        "edges",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _smallest_neighbour(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = larger.where("node != other").distinct()
        smaller = _smallest_neighbour(larger)
        edges = written(
            smaller.select("node", F.col("least").alias("other"))
            .unionByName(smaller.select(F.col("other").alias("node"), F.col("least").alias("other")))
            .where("node != other")
            .distinct(),
            "edges",
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
