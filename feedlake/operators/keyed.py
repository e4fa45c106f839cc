"""Keyed reductions: the latest row per key and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the ``columns`` of the row that is greatest
    by ``order`` (compared left to right).

    Runs as one aggregation, partly before the shuffle, so a key
    delivered very many times is reduced before the shuffle instead of being
    collected into one task.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(payload, rank).alias("_row"))
            .select(key, *[F.col("_row").getField(c).alias(c) for c in columns if c != key]))


def dedupe_by_key(df: DataFrame, keys: list[str], prefer: str) -> DataFrame:
    """One row per ``keys``: the row with the largest ``prefer`` value, ties
    broken by the remaining columns so the answer is deterministic."""
    rest = [c for c in df.columns if c not in keys]
    order = [prefer] + [c for c in rest if c != prefer]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest])
