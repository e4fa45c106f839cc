"""Producer-side jobs: aligned sampling of the source tables, position lookup
and the messages and requests a producer sends for each source row.

Positions mean rank in ascending key order.  Ranks come from a range-partitioned
global ordering (see :mod:`feedlake.operators.ranking`), never from a window
without partitions, so they scale with the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators.ranking import key_at_rank, key_positions, keys_at_positions
from feedlake.sources import envelopes

# Source table of each feed and its key column.
SOURCE_KEYS = {"pin": "index", "geo": "ind", "user": "ind"}


def draw_positions(spark: SparkSession, draws: int, seed: int, rows: int) -> DataFrame:
    """(draw, position) for draws 0..n-1: a seeded 64-bit hash of (seed, draw)
    reduced modulo the row count, so draws are independent and close to
    uniform, and the same seed gives the same positions."""
    return spark.range(draws).select(
        F.col("id").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed).cast("long"), F.col("id")), F.lit(max(rows, 1))).alias("position"))


#: Up to so many draws are looked up without sorting the whole table.
FEW_DRAWS = 1000


def _drawn_keys(table: DataFrame, key: str, picks: DataFrame, draws: int) -> DataFrame:
    """(key, position) for at least the drawn positions of a table."""
    if draws > FEW_DRAWS:
        return key_positions(table, key)
    return keys_at_positions(table, key, [r["position"] for r in picks.select("position").distinct().collect()])


def aligned_sample(spark: SparkSession, post: DataFrame, location: DataFrame, profile: DataFrame,
                   draws: int, seed: int) -> DataFrame:
    """Per draw, a position and the keys found at that position in the three
    source tables (NULL where a table is shorter)."""
    n = post.count()
    picks = draw_positions(spark, draws, seed, n)
    out = picks
    for table, key, name in ((post, "index", "post_index"), (location, "ind", "location_ind"),
                             (profile, "ind", "profile_ind")):
        pos = _drawn_keys(table, key, picks, draws).select(F.col("position"), F.col(key).alias(name))
        out = out.join(pos, "position", "left")
    return out.select("draw", "position", "post_index", "location_ind", "profile_ind").orderBy("draw")


def sampled_feed_messages(spark: SparkSession, sources: dict[str, DataFrame], draws: int,
                          seed: int) -> DataFrame:
    """(draw, topic, ind, value): for each draw, one message per feed whose
    table holds a row at the drawn position; value is the row's JSON object."""
    n = sources["pin"].count()
    picks = draw_positions(spark, draws, seed, n)
    parts = []
    for feed, table in sources.items():
        key = SOURCE_KEYS[feed]
        pos = _drawn_keys(table, key, picks, draws)
        chosen = picks.join(pos, "position").select("draw", F.col(key).alias("_k"))
        rows = table.select(F.col(key).alias("_k"), envelopes.row_value(table).alias("value"))
        parts.append(chosen.join(rows, "_k").select(
            "draw", F.lit(schemas.TOPICS[feed]).alias("topic"), F.col("_k").cast("long").alias("ind"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_feed_messages(messages: DataFrame, root: str) -> None:
    """Write messages as JSON lines, one folder per topic (rerun replaces), in as many
    files as their bytes need."""
    messages.hint("rebalance", "topic").write.mode("overwrite").partitionBy("topic").json(root)


def offset_row_lookup(post: DataFrame, offset: int, count: int = 1, key: str = "index") -> DataFrame:
    """Rows at positions offset .. offset+count-1 in ascending key order; rows
    without a key have no position.  Rows that share a key come together."""
    last = post.where(F.col(key).isNotNull()).count() - 1
    if count < 1 or not 0 <= offset <= last:
        return post.limit(0)
    first_key = key_at_rank(post, key, offset)
    last_key = first_key if count == 1 else key_at_rank(post, key, min(offset + count - 1, last))
    return post.where(F.col(key).between(first_key, last_key)).orderBy(key)


def topic_envelope_encode(sources: dict[str, DataFrame]) -> DataFrame:
    """(topic, ind, body) for every source row, as the producer posts it."""
    parts = [envelopes.encode_topic_envelope(t, schemas.TOPICS[f], SOURCE_KEYS[f]) for f, t in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_put_records_encode(sources: dict[str, DataFrame], partition_keys: dict[str, str] | None = None
                              ) -> DataFrame:
    """(stream, ind, partition_key, data) for every source row.  The partition
    key column is chosen per feed (the row key by default)."""
    parts = [envelopes.encode_put_record(t, schemas.STREAMS[f], SOURCE_KEYS[f],
                                         (partition_keys or {}).get(f))
             for f, t in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_request_encode(sources: dict[str, DataFrame], partition_key: str = "test") -> DataFrame:
    """(stream, ind, body) for every source row: a request with the row inline."""
    return reduce(DataFrame.unionByName, [
        envelopes.encode_stream_envelope(t, schemas.STREAMS[f], SOURCE_KEYS[f], partition_key)
        for f, t in sources.items()])


def stream_put_batches(sources: dict[str, DataFrame], max_records: int = 500) -> DataFrame:
    """Multi-record put requests per stream, at most ``max_records`` each."""
    return envelopes.encode_put_batches(stream_put_records_encode(sources), max_records)
