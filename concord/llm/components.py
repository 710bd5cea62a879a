"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.running import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) from undirected ``edges`` (a, b): the smallest node that each node reaches.

    Only nodes that reach a smaller one are returned.  Large stars and small
    stars take turns: each node hands its smallest neighbour to its larger, then
    to its smaller neighbours, until nothing changes, which takes a number of
    rounds that grows with the logarithm of the longest path.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "edges")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        large = both.where("other > node").join(smallest, "node").selectExpr("other AS high", "least AS low")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (
            large.join(least, "high")
            .selectExpr("low AS high", "least AS low")
            .where("high <> low")
            .union(least.selectExpr("high", "least AS low"))
            .distinct()
        )
        edges, before = stored(small, "edges"), state
        state = _state(edges)
        if state == before:
            break
    return edges.selectExpr("high AS node", "low AS component")
