"""Global rank of a key column (0-based position in ascending key order).

A window without a partition would move every row into one task.  Instead the
keys are range-partitioned and sorted within their partitions, each row's
position inside its partition is read off, and a tiny table of partition sizes
turns those into global positions.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_at_rank(df: DataFrame, key: str, rank: int, ranges: int = 10_000) -> int | None:
    """The integer key at a 0-based rank in ascending order (NULL keys aside), or
    None beyond the ends.

    Keys are counted in at most ``ranges`` equal ranges, then again within the one
    that holds the rank, until it is a single key.  Each pass reads the key column
    alone and sorts no rows."""
    low, high, keys = df.agg(F.min(key), F.max(key), F.count(key)).first()
    if not 0 <= rank < keys:
        return None
    while low < high:
        width = (high - low) // ranges + 1
        place = F.expr(f"(CAST(`{key}` AS DECIMAL(20, 0)) - ({low})) DIV {width}")
        counts = (df.where(F.col(key).between(low, high)).groupBy(place.alias("place")).count()
                  .orderBy("place").collect())
        for place, count in counts:
            if rank < count:
                break
            rank -= count
        low, high = low + place * width, min(high, low + (place + 1) * width - 1)
    return low


def key_positions(df: DataFrame, key: str, out: str = "position") -> DataFrame:
    """(key, position) for every row of ``df``: the row's 0-based rank in
    ascending ``key`` order.  Equal keys get distinct consecutive positions."""
    ranged = (df.select(key).repartitionByRange(key).sortWithinPartitions(key)
              .withColumn("_chunk", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = ranged.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_chunk").cast("long"), 33))
    sizes = ranged.groupBy("_chunk").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_chunk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, "_chunk").select(key, (F.col("_offset") + F.col("_pos")).alias(out))


def keys_at_positions(df: DataFrame, key: str, positions: list[int], out: str = "position",
                      ranges: int = 10_000) -> DataFrame:
    """What :func:`key_positions` gives, for the key ranges that hold some of these ``positions``.

    Integer keys are counted in at most ``ranges`` equal ranges, and only rows of the ranges
    asked for are sorted, so a few positions cost two reads of the key column."""
    low, high = df.agg(F.min(key), F.max(key)).first()
    low, width = low or 0, ((high or 0) - (low or 0)) // ranges + 1
    # Rows without a key come first.
    place = F.coalesce(F.expr(f"(CAST(`{key}` AS DECIMAL(20, 0)) - ({low})) DIV {width}"), F.lit(-1)).alias("_range")
    counts = sorted(map(tuple, df.groupBy(place).count().collect()))
    ends = list(accumulate(count for _, count in counts))
    asked, shifts, sorted_rows = {bisect_right(ends, p) for p in positions if p >= 0} - {len(ends)}, [], 0
    for n in sorted(asked):
        shifts.append((counts[n][0], ends[n] - counts[n][1] - sorted_rows))
        sorted_rows += counts[n][1]
    shift = F.broadcast(df.sparkSession.createDataFrame(shifts, "_range bigint, _shift bigint"))
    rows = df.select(key, place).join(shift, "_range", "left_semi").select(key)
    return (key_positions(rows, key, "_nth").select(key, "_nth", place).join(shift, "_range")
            .select(key, (F.col("_nth") + F.col("_shift")).alias(out)))
