"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import staged


def _hooked(near: DataFrame, smaller: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node: those larger than
    the node, or with ``smaller`` the node itself and those before it."""
    lowest = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    side = F.col("b") < F.col("a") if smaller else F.col("b") > F.col("a")
    links = near.filter(side).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if smaller:
        links = links.unionByName(lowest.select("a", F.col("low").alias("b")))
    return links.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node with an edge; the root is the smallest
    node that can be reached.

    ``edges`` has columns ``a`` and ``b`` of one ordered type; rows with a null
    or with ``a = b`` are left out. Large-star and small-star steps alternate
    until every node hangs on its root, a number of rounds about logarithmic
    in the length of the longest chain. Each round is written to the shared
    folder.
    """
    both = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = staged(both.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = staged(_hooked(_hooked(near, smaller=False), smaller=True), "links")
