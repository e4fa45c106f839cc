"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.vectors import best_in_rows, search_in_blocks, usable_vectors
from feedlake.sources.tables import read_table


QUERIES_AT_ONCE = 256
#: Rows of the first group of similar length; the next ones are twice as large each.
FIRST_ROWS = 256
#: Buckets of near axes hold few of the rows whose cosine with the query is below this.
WIDE_COSINE = 0.3


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation of the columns: three rounds of sign flips and a fast
    Hadamard transform.  The number of rows is a power of two."""
    for flips in signs:
        vectors = vectors * flips[:, None]
        half = 1
        while half < len(vectors):
            pairs = vectors.reshape(-1, 2, half, vectors.shape[1])
            first = pairs[:, 0].copy()
            pairs[:, 0] += pairs[:, 1]
            np.subtract(first, pairs[:, 1], out=pairs[:, 1])
            half *= 2
    return vectors


def _hashable(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors as columns, with as many rows as the next power of two."""
    more = (1 << (vectors.shape[1] - 1).bit_length()) - vectors.shape[1]
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]
    return np.pad(unit.T.astype(np.float32), ((0, more), (0, 0)))


def _length_groups(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of vectors of similar length, longest first.  The first groups are small, so
    that queries soon know what a row must reach."""
    order, at, size = np.argsort(-lengths, kind="stable"), 0, FIRST_ROWS
    while at < len(order):
        alike = np.searchsorted(-lengths[order], -lengths[order[at]] / 2, side="right")
        upto = min(at + size, max(int(alike), at + 1))
        yield order[at:upto]
        at, size = upto, 2 * size


def hashed_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                      tables: int, probes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best among the rows that share a bucket with it, by exact
    inner product; ties go to smaller ids.

    A table rotates the unit vectors and puts each into the bucket of its nearest signed
    axis.  Groups of similar length come one after another.  The k-th product found so far, over
    the lengths of query and group, is the cosine that a row must reach.  A query looks into the
    buckets of its ``probes`` nearest axes; where a row at a wide angle could still be among the
    best, or fewer than ``k`` are found, it goes on to all axes."""
    unit, lengths = _hashable(vectors), np.linalg.norm(vectors, axis=1)
    asked, sizes = _hashable(queries), np.linalg.norm(queries, axis=1)
    width = len(unit)
    signs = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), size=(tables, 3, width))
    buckets, near = [], []
    for own in signs:
        turned = rotate(unit, own)
        axis = np.abs(turned).argmax(axis=0)
        buckets.append(axis + width * (turned[axis, np.arange(len(axis))] < 0))
        turned = rotate(asked, own)
        turned = np.concatenate([turned, -turned])
        probed = np.zeros(turned.shape, dtype=bool)
        np.put_along_axis(probed, np.argpartition(-turned, min(probes, 2 * width) - 1, axis=0)[:probes], True, axis=0)
        near.append(probed)
    groups = list(_length_groups(lengths))
    results = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(at, at + QUERIES_AT_ONCE)
        near_part = [np.ascontiguousarray(probed[:, part]) for probed in near]
        best = np.full(len(queries[part]), -np.inf)
        rows, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for group in groups:
            reach = np.maximum(sizes[part] * lengths[group[0]], 1e-300)
            live = best <= reach * (1 + 1e-9)
            if not live.any():
                break
            met = np.repeat((best < WIDE_COSINE * reach)[None], len(group), axis=0)
            for probed, bucket in zip(near_part, buckets):
                met |= probed[bucket[group]]
            met &= live & (query_ids[part] != ids[group][:, None])
            # One matrix product costs less than to pick out the pairs that met; the others don't count.
            rough = np.where(met, vectors[group] @ queries[part].T, -np.inf)
            bar = best if len(group) <= k else np.maximum(best, np.partition(rough, len(group) - k, axis=0)[len(group) - k])
            j, i = np.nonzero(met & (rough >= bar - 1e-9 * reach))
            # Summed row by row, so that equal vectors get equal scores.
            products = (queries[part][i] * vectors[group[j]]).sum(axis=1)
            better = products >= best[i]
            rows, found, scores = (np.concatenate(x) for x in (
                (rows, i[better]), (found, ids[group[j[better]]]), (scores, products[better])))
            kept = best_in_rows(rows, found, scores, k)
            rows, found, scores = rows[kept], found[kept], scores[kept]
            full = np.flatnonzero(np.bincount(rows, minlength=len(best)) == k)
            best[full] = scores[np.searchsorted(rows, full, side="right") - 1]
        results.append((rows + at, found, scores))
    return tuple(np.concatenate(x) for x in zip(*results))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, tables: int = 16, probes: int = 8) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of the ``k`` rows of ``vectors`` found
    with the largest inner product for each of ``queries`` (both: ``vec_id``, ``vector``).

    Every row is hashed and every block of rows keeps its own tables, so equal or
    crowded vectors don't gather in one task.  More ``tables`` or ``probes`` find more
    of the true neighbours and cost more.  Every query gets ``k`` rows, or all others if there
    are fewer; zero vectors should be left out."""
    def search(*given):
        return hashed_neighbours(*given, tables=tables, probes=probes)

    return search_in_blocks(vectors, queries, k, search).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth embedding."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
    vectors = vectors.where(F.exists("vector", lambda x: x != 0)).checkpoint()
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)
