"""Ordered scans over very large groups without funnelling a group into one task.

A running statistic over an ordered group (``max`` of everything before a row)
is usually written as a window partitioned by the group.  When one group holds
a third of all rows that window runs in one task.  Here the rows are instead
range-partitioned on (group, order) into balanced chunks, each chunk computes
its local running value in parallel, and a tiny table of per-chunk maxima
supplies the carry from the chunks before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _chunked(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Range-partition on (keys, order), tag every row with its chunk number,
    and cut the lineage so the tagging is fixed even if an executor is lost."""
    ranged = df.repartitionByRange(*keys, order).withColumn("_chunk", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def previous_max(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same ``keys`` group
    that come strictly before the row in ``order`` (NULL for the first row).
    Rows with equal ``order`` see each other in arbitrary order.
    """
    chunked = _chunked(df, keys, order)
    before = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local", F.max(value).over(before))
    chunk_max = chunked.groupBy(*keys, "_chunk").agg(F.max(value).alias("_cmax"))
    carry_w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_chunk").alias("_k_chunk"),
                             F.max("_cmax").over(carry_w).alias("_carry"))
    cond = reduce(lambda a, b: a & b,
                  [local[k].eqNullSafe(carry[f"_k_{k}"]) for k in keys] + [local["_chunk"] == carry["_k_chunk"]])
    joined = local.join(carry, cond, "left")
    return joined.select(*df.columns, F.greatest("_local", "_carry").alias(out))
