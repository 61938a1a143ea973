"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with.

    ``links`` has columns ``a`` and ``b``. Nodes that are the smallest of their
    component, as those without links are, have no row.
    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are. Each step
    keeps at most one link per input link, and the number of steps grows with
    the logarithm of a component's size. Every round is checkpointed to the
    shared folder, so lost executors cost one round.
    """
    edges = checkpointed(_tidy(links))
    state = _state(edges)
    while True:
        edges = checkpointed(_small_star(_large_star(edges)))
        if (new := _state(edges)) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return _tidy(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a")
    return _tidy(moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest))
