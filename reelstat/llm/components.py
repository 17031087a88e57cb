"""Connected components of an undirected link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``id``, ``component``.

    ``links`` has two long columns, ``a`` and ``b``, without nulls.  Each round
    points every node's larger neighbours at its smallest neighbour, then every
    node at its own smallest neighbour, until the links are stars around the
    smallest ids; the number of rounds grows with the logarithm of the longest
    path.  Only links are ever joined, each round is written to the shared
    folder, and minima are written before they are joined back so that adaptive
    execution can split a node with very many links.
    """
    links = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point_at_smallest(both, larger_only=True)
        small = _point_at_smallest(large, larger_only=False)
        discard(links, large)
        links, before = small, state
        state = _state(links)
        if state == before:
            break
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()


def _point_at_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` (all, or those above it), and the node, to the smallest of them."""
    lowest = materialize(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "smallest_neighbour")
    joined = links.join(lowest, "a")
    neighbours = (joined.where("b > a") if larger_only else joined).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = lowest.select("a", F.col("low").alias("b"))
    out = materialize(neighbours.unionByName(own).where("a != b").distinct(), "links")
    discard(lowest)
    return out


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the link set that changes whenever a link does."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
