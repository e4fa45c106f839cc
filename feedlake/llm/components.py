"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` (the component's smallest node) for every node of
    ``edges`` (columns ``a`` and ``b``, longs) but the roots themselves.

    Alternates two steps that keep components intact until the edges stop
    changing: each node hands its larger neighbours to its smallest neighbour,
    then each node joins its smaller neighbours to the smallest of them.  The
    number of passes grows with the logarithm of a component's size.  Minima are
    aggregated before the join, so that a node with very many edges is no single
    task's work.  Every pass is stored by a reliable checkpoint."""
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(smallest, "a")
        edges = (joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(smallest.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of the edges: equal before and after a pass only once
    they have settled."""
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"),
                           F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
