"""Blocks of vectors for searches of a stated query set against all rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ids and vectors of queries, ids and vectors of candidates, how many to find
#: -> positions of queries, ids found, scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of all rows that have an id and a vector of
    finite components.  Rows that share an id are one vector, the one that sorts last."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
            .groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def best_in_rows(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best entries of each row: highest scores, then smaller
    ids; sorted by row and rank."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    first = np.searchsorted(rows, rows, side="left")
    return order[np.arange(len(rows)) - first < k]


def search_in_blocks(vectors: DataFrame, queries: DataFrame, k: int, search: Search, block_rows: int = 8192,
                     query_rows: int = 4096) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` of each query's ``k`` best rows.

    Both sides (``vec_id``, ``vector``; stored) are dealt into blocks of about these
    many rows, and each task searches one block of vectors for one block of queries.
    Memory is bounded whatever the data, and blocks need nothing from each other; their
    best rows are merged in the end."""
    blocks = -(-vectors.count() // block_rows) or 1
    query_blocks = -(-queries.count() // query_rows) or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "vector", part(query_blocks).alias("query_block")).withColumn("block", every(blocks))
    right = vectors.select("vec_id", "vector", part(blocks).alias("block")).withColumn("query_block", every(query_blocks))

    def find(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if len(q) and len(c):
            width = max(q["vector"].map(len).max(), c["vector"].map(len).max())
            found = search(q["vec_id"].to_numpy(), _matrix(q["vector"], width), c["vec_id"].to_numpy(),
                           _matrix(c["vector"], width), k)
        return pd.DataFrame({"query_id": q["vec_id"].to_numpy()[found[0]], "vec_id": found[1], "score": found[2]})

    # A pair of blocks is much work for its bytes, so pairs are spread whatever their size.
    pair, tasks = ("block", "query_block"), min(blocks * query_blocks, 10_000)
    near = (left.repartition(tasks, *pair).groupBy(*pair).cogroup(right.repartition(tasks, *pair).groupBy(*pair))
            .applyInPandas(find, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
