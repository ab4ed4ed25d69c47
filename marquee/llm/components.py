"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import workspace


def _smallest(pairs: DataFrame) -> DataFrame:
    """Per node a, the least of itself and its neighbours b."""
    return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the least id reachable from each node that has a link.

    Links may repeat, run both ways or join a node to itself; links with a null
    end are ignored. Alternates two steps until nothing changes: hang every
    larger neighbour under a node's smallest neighbour, then do the same for the
    smaller ones. Both are plain joins on aggregated minima, so no node's
    neighbours are ever gathered, and the number of rounds grows with the
    logarithm of the graph's size. Each round is written to the shared folder.
    """
    edges = workspace.materialize(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where((F.col(a).isNotNull()) & (F.col(b).isNotNull()) & (F.col(a) != F.col(b)))
        .distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_smallest(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a <> b")
            .distinct()
        )
        low = _smallest(large)
        small = (
            large.join(low, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(low.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct()
        )
        edges = workspace.materialize(small, "links")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)
