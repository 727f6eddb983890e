"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node that links name.

    ``links`` has columns ``a`` and ``b``. Links to itself and repeated links
    change nothing; links with a null end are left out. Each round points the
    larger neighbours of a node at its smallest neighbour, then the smaller ones,
    which ends in one star per component after a number of rounds that grows with
    the logarithm of the component's size.
    """
    edges = saved(_directed(links), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = saved(_to_smallest(_to_smallest(both, larger=True), larger=False), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger end ``a`` to the smaller end ``b``."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of every ``a`` at the smallest of them and ``a``.

    ``larger``: the neighbours larger than ``a``; else all, and ``a`` itself.
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = edges.join(smallest, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest)
    return _directed(moved.toDF("a", "b"))


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mark = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mark), F.sum(F.shiftright(mark, 20))).first())
