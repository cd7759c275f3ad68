"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.stored import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that ``links`` names.

    Alternates two contractions until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each is one
    aggregation and one join; the number of passes grows with the logarithm of the
    longest chain. Null ends, repeated links and links to oneself change nothing.
    """
    edges = written(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links"
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        edges = _to_smallest(both, F.col("root") > F.col("node"))
        edges = written(_to_smallest(edges, F.lit(True)), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.union(roots)


def _to_smallest(edges: DataFrame, moved) -> DataFrame:
    """Link the neighbours of each node that ``moved`` selects, and the node itself,
    to the smallest of all its neighbours and itself."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("low")).select(
        "node", F.least("node", "low").alias("low")
    )
    handed = edges.where(moved).join(smallest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
    own = smallest.select("node", F.col("low").alias("root"))
    return handed.union(own).where("node > root").distinct()
