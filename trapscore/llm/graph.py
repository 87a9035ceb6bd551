"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapscore.llm.texts import stage


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``: the smallest node connected with each node of an edge list ``a``, ``b``.

    Every round ties the larger neighbours of each node to its smallest neighbour,
    then the smaller ones. The number of rounds grows with the logarithm of the
    graph's size, and no neighbourhood is ever gathered in one place. Roots
    themselves are not listed.
    """
    edges = stage(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                       .filter("node != root").distinct(), "edges")
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = (both.join(least, "node").filter("root > node")
                     .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").filter("root != least")
                      .select(F.col("root").alias("node"), F.col("least").alias("root")))
        edges = stage(small.union(least).distinct(), "edges")
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
