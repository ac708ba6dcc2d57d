"""Connected components of a graph given as edges, or of records that share
link values.

Edges are rewired to stars: a large-star step points every larger neighbour
of a node at the node's smallest neighbour, a small-star step does so for the
smaller ones.  Alternating the two until no edge changes leaves every node
tied to the smallest node of its component, after a number of rounds that
grows with the logarithm of the longest chain.  Each step is a map-side
combined ``min`` and a join, and edges are written out in each round to keep the lineage
short; neighbourhoods are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.session import saved


def edge_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``, whose
    order does not matter; ``component`` is the smallest node reached."""
    stars = saved(edges.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = _state(stars)
    while True:
        stars = saved(_small_star(_large_star(stars)), "edges")
        before, state = state, _state(stars)
        if state == before:
            break
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def link_components(members: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """``(node, component)`` for every node of ``members``; ``component`` is
    the smallest node of its component.  ``members`` holds ``(node, link)``
    rows; NULL links connect nothing.  A link is never expanded into pairs:
    its members are tied to its smallest one."""
    m = members.select(F.col(node).alias("a"), F.col(link).alias("l")).where(F.col("l").isNotNull())
    shared = m.groupBy("l").agg(F.min("a").alias("b"), F.max("a").alias("_most")).where("b < _most")
    found = edge_components(m.join(shared, "l").select("a", "b"))
    everyone = members.select(F.col(node).alias("node")).distinct()
    return (everyone.join(found, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum that changes when an edge does."""
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum((hashed % 1_000_003).cast("decimal(20,0)")),
                           F.bit_xor(hashed)).first())
