"""Connected components of a large undirected graph.

Alternating star contraction: every round first points the larger neighbours
of each node at its smallest neighbour (large star), then does the same for
the smaller ones (small star).  A component ends as a star around its
smallest node after a number of rounds that grows with the logarithm of its
size.  Only nodes that have edges take part, a hub's edges are minimised in
partial aggregates before the shuffle, and every half round is checkpointed
into the shared folder, so a lost executor costs that half round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.session import shared_folder


def connected_components(nodes: DataFrame, edges: DataFrame, *, node: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` where component is the smallest node id of the
    node's connected component.

    ``edges`` may contain both directions, loops and repeats; rows with a null
    end are no edges.  Nodes without edges are their own component, repeated
    nodes appear once.  Runs until no edge changes, however long a chain is.
    """
    shared_folder(nodes.sparkSession)
    stars = (edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
             .select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
             .filter("u != v").distinct().checkpoint())
    before = _state(stars)
    while before["n"]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("low"))
        large = (both.filter("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct().checkpoint())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        stars = (large.join(lowest, "u")
                 .select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"),
                         F.col("low").alias("v")).distinct().checkpoint())
        after = _state(stars)
        if after == before:
            break
        before = after
    names = nodes.select(F.col(node).alias("u")).distinct()
    return (names.join(stars, "u", "left")
            .select(F.col("u").alias(node), F.coalesce("v", "u").alias("component")))


def _state(edges: DataFrame):
    """Number and order-free digest of the edges: equal when nothing changed."""
    return edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("digest")).first()
