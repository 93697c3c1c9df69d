"""Connected components of large undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relink.session import reliable_checkpoint


def _state(edges: DataFrame) -> tuple:
    """Equal for two sets of edges only if they are (all but surely) the same."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of every node that has an edge.

    ``edges``: columns ``a, b`` of one orderable type; self-links, repeats and
    cycles change nothing.  Returns ``node, root``; nodes that are their own
    root have no row.

    Large-star and small-star steps alternate until nothing changes.  Each
    hangs a node's neighbours on the smallest of them, so a chain shortens by
    a factor a round, and the number of edges never grows.  Minima are taken
    with map-side aggregation, so a hub's neighbours don't meet in one task."""
    def ordered(e: DataFrame) -> DataFrame:
        return e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = reliable_checkpoint(ordered(edges))
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = reliable_checkpoint(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = reliable_checkpoint(ordered(hung.unionByName(least.withColumnRenamed("m", "b"))))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
