"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from.  Rows
    without an id count as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_side(df: DataFrame, most_rows: int = 200_000, most_bytes: int = 1 << 24) -> DataFrame:
    """``df`` marked for broadcast where its rows and bytes (written as text) prove it
    small; otherwise unmarked, so that the join shuffles.  Give it a stored table."""
    if df.count() > most_rows:
        return df
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= most_bytes else df


def spread_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``left`` joined with ``right``, which has one row per key and is stored, where one
    key may hold most of the rows of ``left``.

    Keys with more than a thousandth of these rows, so fewer than a thousand keys, are
    dealt out over several tasks.  ``left`` is computed once more to count them, unless
    ``right`` is small enough for every task to have it whole."""
    small = small_side(right)
    if small is not right:
        return left.join(small, keys, how)
    counts = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    part = max(10_000, (counts.agg(F.sum("_rows")).first()[0] or 0) // 1000)
    hot = F.broadcast(counts.where(F.col("_rows") > part)
                      .select(*keys, F.ceil(F.col("_rows") / part).cast("int").alias("_parts")).checkpoint())
    parts = F.coalesce("_parts", F.lit(1))
    dealt = left.join(hot, keys, "left").withColumn("_part", F.pmod(F.monotonically_increasing_id(), parts).cast("int"))
    copied = right.join(hot, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(copied.drop("_parts"), [*keys, "_part"], how).drop("_part")


def first_by_hash(rows: DataFrame, group: str, counts: dict, most: int) -> DataFrame:
    """The ``most`` rows with the smallest ``h``, a 64-bit hash, of each group in
    ``counts`` (its rows by group; a bounded number of groups).

    Hashes spread evenly, so those wanted lie in a part of the range that the count
    tells.  Only rows of twice that part are sorted, however large a group is."""
    if not counts:
        return rows.limit(0)
    low, whole = -(1 << 63), (1 << 64) - 1
    upto = {g: low + min(whole, whole * 2 * most // n) for g, n in counts.items()}
    bounds = F.create_map(*[F.lit(x) for pair in upto.items() for x in pair])
    order = Window.partitionBy(group).orderBy("h")
    return (rows.where(F.col("h") <= F.try_element_at(bounds, F.col(group)))
            .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most).drop("_n"))


def number_rows(df: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``: numbers without gaps, from 0, for the rows of each group.

    A group may hold most of the table, so each is cut into chunks by a hash of
    the ``order`` columns; rows are numbered inside a chunk and shifted by the
    rows of the chunks before it.  ``group`` must not be null, and ``df`` must
    give the same rows when it is computed again."""
    chunks = partitions(df.sparkSession)
    cut = df.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)).cast("int"))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    shift = (cut.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_rows"))
             .select(group, "_chunk", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_shift")))
    inside = Window.partitionBy(group, "_chunk").orderBy(*order)
    return (cut.withColumn("_place", F.row_number().over(inside)).join(shift, [group, "_chunk"])
            .withColumn(out, F.col("_shift") + F.col("_place") - 1).drop("_chunk", "_place", "_shift"))


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted Arrow batches where the key columns change.  Yields a table and
    the bounds of its runs (first row of each, then the table's end); no run is
    split between two tables."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*rest, batch]).combine_chunks()
        bounds = _bounds(table, keys)
        last = int(bounds[-2])
        if last:
            yield table.slice(0, last), bounds[:-1]
        rest = table.slice(last).to_batches()
    if rest:
        table = pa.Table.from_batches(rest).combine_chunks()
        yield table, np.array([0, table.num_rows])


def _bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    change = np.zeros(table.num_rows - 1, dtype=bool)
    for key in keys:
        values = table[key].to_numpy()
        change |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [table.num_rows]])
