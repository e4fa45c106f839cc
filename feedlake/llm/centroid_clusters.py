"""Exact centroid clustering that skips most distances.

For each vector and centroid a round keeps the last distance that was computed, and
when.  The centroid can't have come nearer since than it has moved in total, which the
centroids of all earlier rounds tell.  A distance is computed anew only if that bound
doesn't rule the centroid out."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.vectors import usable_vectors
from feedlake.sources.tables import read_table, work_root


def nearest_centroids(vectors: np.ndarray, cluster: np.ndarray, bounds: np.ndarray, computed: np.ndarray,
                      history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest of the last centroids in ``history`` (round, centroid, component), exactly, and the
    squared distance to it; ties go to the smaller number.  Also gives the new bounds.

    ``cluster`` is each vector's centroid so far, ``bounds`` its distance to each centroid in the
    round ``computed``."""
    last, count = len(history) - 1, history.shape[1]
    moved = np.linalg.norm((history[-1] - history).astype(float), axis=2)
    own = ((vectors - history[-1][cluster]) ** 2).sum(axis=1)
    # Room for the rounding of bounds, which are stored in single precision.
    least = bounds * (1 - 1e-6) - moved[computed, np.arange(count)] - 1e-3
    unsure = least <= np.sqrt(own)[:, None]
    unsure[np.arange(len(vectors)), cluster] = True
    squares = np.full(bounds.shape, np.iinfo(np.int64).max)
    for number in range(count):
        rows = np.flatnonzero(unsure[:, number])
        squares[rows, number] = ((vectors[rows] - history[-1][number]) ** 2).sum(axis=1)
    nearest = squares.argmin(axis=1)
    return (nearest, squares[np.arange(len(vectors)), nearest],
            np.where(unsure, np.sqrt(squares.astype(float)), bounds), np.where(unsure, last, computed))


STATE = "vec_id long, vector array<long>, cluster int, distance long, bounds array<float>, computed array<short>"


def _assign(vectors: DataFrame, history: np.ndarray) -> DataFrame:
    """``vectors`` with their nearest centroids.  In the first round they have no other columns."""
    count, first = history.shape[1], len(history) == 1

    def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        ends = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1), kind))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n, columns = batch.num_rows, dict(zip(batch.schema.names, batch.columns))
            table = lambda name: columns[name].flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
            if first:
                state = np.zeros(n, np.int64), np.zeros((n, count)), np.zeros((n, count), np.int64)
            else:
                state = columns["cluster"].to_numpy(), table("bounds").astype(float), table("computed").astype(np.int64)
            nearest, distance, bounds, computed = nearest_centroids(table("vector"), *state, history)
            yield pa.RecordBatch.from_arrays(
                [columns["vec_id"], columns["vector"], pa.array(nearest, pa.int32()), pa.array(distance),
                 lists(bounds.astype(np.float32), pa.float32()), lists(computed.astype(np.int16), pa.int16())],
                ["vec_id", "vector", "cluster", "distance", "bounds", "computed"])

    return vectors.mapInArrow(assign, STATE)


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int, folder: str) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``vector``, ``cluster`` and ``distance`` (squared) of all ``vectors``, and the final
    centroids.

    ``vectors``: ``vec_id`` and ``vector`` of whole numbers, all with as many components as the
    ``centroids``; distances are exact below 2^63.  Each round moves every centroid to the mean
    of its vectors, rounded down; one without vectors stays.  The state of every round is
    stored in ``folder``, which all executors share.  The driver holds the centroids of all
    rounds, nothing that grows with the table."""
    spark, width = vectors.sparkSession, centroids.shape[1]
    history = centroids[None].astype(np.int64)
    for nth in range(rounds + 1):
        _assign(vectors, history).write.option("compression", "zstd").parquet(f"{folder}/{nth}")
        vectors = spark.read.parquet(f"{folder}/{nth}")
        if nth == rounds:
            return vectors.select("vec_id", "vector", "cluster", "distance"), history[-1]
        sums = vectors.groupBy("cluster").agg(F.count(F.lit(1)), *(F.sum(F.col("vector")[i]) for i in range(width)))
        moved = history[-1].copy()
        for number, count, *total in sums.collect():
            moved[number] = [x // count for x in total]
        history = np.concatenate([history, moved[None]])


def embedding_clusters(spark: SparkSession, tables_dir: str, clusters: int = 40, rounds: int = 5,
                       width: int = 64) -> DataFrame:
    """Cluster of every embedding with 64 components, as whole numbers, and how tight clusters are.

    The first centroids are the vectors whose ids have the smallest digests.  Vectors that share
    an id count as one; an empty table gives an empty result."""
    table = read_table(spark, tables_dir, "embeddings").where(F.size("embedding") == width)
    vectors = usable_vectors(table, "embedding").select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * 256)).alias("vector")).checkpoint()
    digest = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = [r["vector"] for r in vectors.orderBy(digest).limit(clusters).collect()]
    centroids = np.array(first, dtype=np.int64).reshape(-1, width)
    if len(first):
        folder = f"{work_root(spark)}/embedding_clusters/{uuid.uuid4().hex}"
        found, centroids = cluster_vectors(vectors, centroids, rounds, folder)
    else:
        found = vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    inertia = dict(map(tuple, found.groupBy("cluster").agg(F.sum("distance")).collect()))
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)]
    # One row for each centroid.
    told = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(told), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
