"""Shards of near equal size that hold documents with similar metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.common import number_rows
from feedlake.sources.tables import read_table

#: Bits of the order value, and those that one pass over the rows settles.
ORDER_BITS, PASS_BITS = 60, 15


def _of_node(values: list) -> Column:
    """A row's entry in a list with one value for each node."""
    return F.get(F.lit(values), F.col("node"))


def _quantiles(rows: DataFrame, goals: list[float], tolerance: float) -> list[int]:
    """For each node, the order value up to which rows go left, so that their sizes
    come near the node's goal.  A goal of 0 keeps a node whole.

    Each pass sums sizes in bins of the order value and goes on within the bin that
    holds the goal, until what a bin could shift no longer matters."""
    cuts = [1 << ORDER_BITS] * len(goals)
    prefix, before, open_goals = [0] * len(goals), [0.0] * len(goals), list(goals)
    for shift in range(ORDER_BITS - PASS_BITS, -1, -PASS_BITS):
        there = (_of_node(open_goals) > 0) & (F.shiftright("value", shift + PASS_BITS) == _of_node(prefix))
        bins = rows.where(there).groupBy("node", F.shiftright("value", shift).alias("bin")).agg(F.sum("size").alias("size"))
        upto = _of_node(before) + F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        over = (bins.withColumn("upto", upto).where(F.col("upto") >= _of_node(open_goals))
                .groupBy("node").agg(F.min(F.struct("bin", "upto", "size")).alias("b")).select("node", "b.*").collect())
        open_goals = [0.0] * len(goals)
        for r in over:
            node, below = r["node"], r["upto"] - r["size"]
            if shift == 0 or r["size"] <= tolerance:
                nearer = r["upto"] - goals[node] <= goals[node] - below
                cuts[node] = ((r["bin"] + nearer) << shift) - 1
            else:
                prefix[node], before[node], open_goals[node] = r["bin"], float(below), goals[node]
        if not any(open_goals):
            break
    return cuts


def kd_tree_shards(docs: DataFrame, dims: list[str], shards: int, tolerance: float = 1e-3) -> DataFrame:
    """``docs`` with ``shard``: the leaf of a k-d tree over the numeric columns
    ``dims``.  ``docs`` also has ``size``, the weight, and ``tie``, a 30-bit hash
    that orders rows with equal metadata; none of these may be null.

    A node that stands for n shards is split along its widest dimension (as a part of
    the whole table's width) where ``n // 2`` shards' weight lies to the left.  All
    nodes of a level are split together; the driver sees a row per node.  Shard sizes
    differ by about a row per level, or ``tolerance`` of a shard's size.  Rows with
    the same metadata and hash stay together."""
    rows = docs.select(*docs.columns, F.lit(0).alias("node"))
    leaves, width, least = [shards] + [0] * (shards - 1), [], 0.0
    spans = [f(d).cast("double").alias(f"{n}{i}") for i, d in enumerate(dims) for n, f in (("low", F.min), ("high", F.max))]
    while max(leaves) > 1:
        widest, low, high, goals = [0] * shards, [0.0] * shards, [1.0] * shards, [0.0] * shards
        stats = rows.groupBy("node").agg(F.sum("size").alias("size"), *spans).collect()
        for r in stats:
            spread = [r[f"high{i}"] - r[f"low{i}"] for i in range(len(dims))]
            if not width:
                width, least = [max(x, 1e-9) for x in spread], tolerance * r["size"] / shards
            node, n = r["node"], leaves[r["node"]]
            widest[node] = at = max(range(len(dims)), key=lambda i: spread[i] / width[i])
            low[node], high[node] = r[f"low{at}"], r[f"high{at}"] if spread[at] else r[f"low{at}"] + 1
            goals[node] = r["size"] * (n // 2) / n if n > 1 else 0.0
        # Place along the widest dimension in 30 bits, then the hash in 30 more.
        along = F.get(F.array(*[F.col(d).cast("double") for d in dims]), _of_node(widest))
        scaled = F.floor((along - _of_node(low)) / (_of_node(high) - _of_node(low)) * ((1 << 30) - 1))
        valued = rows.withColumn("value", F.shiftleft(scaled.cast("long"), 30) + F.col("tie")).checkpoint()
        cuts = _quantiles(valued, goals, least) if stats else [0] * shards
        right = [node + n // 2 for node, n in enumerate(leaves)]
        rows = valued.withColumn("node", F.when(F.col("value") > _of_node(cuts), _of_node(right)).otherwise(F.col("node"))).drop("value")
        for node, n in enumerate(list(leaves)):
            if n > 1:
                leaves[node], leaves[node + n // 2] = n // 2, n - n // 2
    return rows.withColumnRenamed("node", "shard")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of every document (``doc_id``, ``text``, ``lang``, ``source``):
    columns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes and 8 more.  Shards have near equal sizes and
    split the documents by source, language, size and id.  Null texts weigh 8 bytes;
    null metadata sorts first; an empty table gives an empty result."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       *(F.coalesce(F.crc32(F.col(c).cast("binary")), F.lit(0)).alias(f"_{c}") for c in ("source", "lang")))
    rows = rows.withColumn("_size", F.log2("size")).withColumn("_id", F.coalesce("doc_id", F.lit(0)))
    rows = rows.withColumn("tie", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1 << 30))).checkpoint()
    placed = kd_tree_shards(rows, ["_source", "_lang", "_size", "_id"], shards)
    return (number_rows(placed, "shard", ["doc_id", "text_crc32"], "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
