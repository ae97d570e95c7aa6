"""Connected components of a graph that lives in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    """Number and order-free digest of the edges, to see whether a round changed them."""
    return tuple(edges.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that an edge touches.

    ``edges`` has ``a`` and ``b``. Returns ``node`` and ``root``. Alternates
    the large-star and small-star steps, which reattach the neighbours of a
    node to the smallest of them; the number of rounds grows with the logarithm
    of the graph, edges never multiply, and each round is checkpointed.
    """
    edges = edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        edges = both.where("b > a").join(least, "a").selectExpr("b AS a", "least AS b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = (
            edges.join(least, "a")
            .select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
            .selectExpr("e.a AS a", "e.least AS b")
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.selectExpr("a AS node", "b AS root").unionByName(edges.selectExpr("b AS node", "b AS root").distinct())
