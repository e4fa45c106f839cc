"""Exact search for the largest inner products, by buckets of similar length."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.vectors import best_in_rows, search_in_blocks, usable_vectors
from feedlake.sources.tables import read_table

BUCKET_ROWS = 1024
#: Local cosine threshold from which single coordinates rule out enough of a bucket.
COORDINATES_FROM = 0.9
FOCUS = 3


class _Bucket:
    """Vectors of similar length, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.vectors, self.lengths = ids, vectors, lengths
        self.sorted: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def by_coordinates(self, query: np.ndarray, cosine: float) -> np.ndarray:
        """Rows that may have at least this cosine with a unit query.  Along each axis
        the angle of such a row is within arccos(cosine) of the query's angle, which
        bounds its coordinate; the query's largest coordinates bound it best."""
        if self.sorted is None:
            unit = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
            order = np.argsort(unit, axis=0)
            self.sorted = unit, order, np.take_along_axis(unit, order, axis=0)
        unit, order, values = self.sorted
        axes = np.argsort(-np.abs(query))[:FOCUS]
        angle, reach = np.arccos(np.clip(query[axes], -1, 1)), np.arccos(min(cosine, 1.0)) + 1e-6
        low, high = np.cos(np.minimum(angle + reach, np.pi)) - 1e-9, np.cos(np.maximum(angle - reach, 0)) + 1e-9
        a = [np.searchsorted(values[:, x], lo, side="left") for x, lo in zip(axes, low)]
        b = [np.searchsorted(values[:, x], hi, side="right") for x, hi in zip(axes, high)]
        least = int(np.argmin(np.subtract(b, a)))
        rows = order[a[least]:b[least], axes[least]]
        near = unit[rows][:, axes]
        return rows[((near >= low) & (near <= high)).all(axis=1)]


def largest_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` largest inner products with rows of another id; ties go to
    smaller ids.

    Buckets come longest first.  The k-th product found so far, over the lengths of
    query and bucket, is the cosine that a row of the bucket must reach.  Above 1 the
    bucket is skipped.  If it is high, coordinates pick the rows to verify; else those
    that are long enough are verified."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    size = np.linalg.norm(queries, axis=1)
    best = np.full(len(queries), -np.inf)
    rows, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for at in range(0, len(order), BUCKET_ROWS):
        part = order[at:at + BUCKET_ROWS]
        bucket = _Bucket(ids[part], vectors[part], lengths[part])
        reach = size * bucket.lengths[0]
        cosine = np.where(reach > 0, best / np.maximum(reach, 1e-300), np.where(best > 0, np.inf, -np.inf))
        live = cosine <= 1 + 1e-9
        if not live.any():
            break
        narrow = live & (cosine >= COORDINATES_FROM)
        new = []
        if (wide := np.flatnonzero(live & ~narrow)).size:
            least = np.where(best[wide] > 0, best[wide] / np.maximum(size[wide], 1e-300), 0).min()
            long = int(np.searchsorted(-bucket.lengths, -least * (1 - 1e-9), side="right"))
            products = queries[wide] @ bucket.vectors[:long].T
            products[query_ids[wide][:, None] == bucket.ids[None, :long]] = -np.inf
            bar = best[wide]
            if long > k:
                bar = np.maximum(bar, np.partition(products, long - k, axis=1)[:, long - k])
            i, j = np.nonzero((products >= bar[:, None]) & (products > -np.inf))
            new.append((wide[i], bucket.ids[j], products[i, j]))
        for i in np.flatnonzero(narrow):
            j = bucket.by_coordinates(queries[i] / size[i], cosine[i])
            j = j[bucket.ids[j] != query_ids[i]]
            new.append((np.full(len(j), i), bucket.ids[j], bucket.vectors[j] @ queries[i]))
        rows, found, scores = (np.concatenate(x) for x in zip((rows, found, scores), *new))
        kept = best_in_rows(rows, found, scores, k)
        rows, found, scores = rows[kept], found[kept], scores[kept]
        full = np.flatnonzero(np.bincount(rows, minlength=len(queries)) == k)
        best[full] = scores[np.searchsorted(rows, full, side="right") - 1]
    return rows, found, scores


def integer_vectors(table: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """Usable vectors with each component x as floor(scale * x)."""
    return usable_vectors(table, vector).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of the ``k`` rows of ``vectors`` with
    the largest inner product for each of ``queries``, exactly, ties to smaller ids.

    Both have ``vec_id`` and ``vector`` with whole-numbered components; a row is no
    answer to a query of its own id.  Products are exact below 2^53.  Fewer than ``k``
    other rows are all returned; without rows or queries the result is empty."""
    return search_in_blocks(vectors, queries, k, largest_products).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", F.col("score").cast("long").alias("score"))


def embedding_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest integer products for every fiftieth embedding."""
    vectors = integer_vectors(read_table(spark, tables_dir, "embeddings"), "embedding").checkpoint()
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
