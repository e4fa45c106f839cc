"""Stateful stream jobs: retry filtering, hourly counts and keyed latest state.

* Retry filter: a record is dropped when one with the same partition key and payload
  was read before it and arrived at most 24 hours before or after it.  Records of a
  micro-batch count as read in the order of their sequence numbers.  State holds, per
  shard and hash bucket of (key, payload digest), spans of arrivals.  A span is dropped
  once a record of its shard arrived 48 hours after it: only records that come over 24
  hours late could still need it.  So state holds two days of arrivals, however much
  history is replayed.
* Hourly counts and latest rows: each micro-batch adds the rows that it changed to a plain
  table, and readers take the newest row of each key.  So every micro-batch shows at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlake import schemas
from feedlake.functions import columns as C
from feedlake.operators.keyed import latest_per_key
from feedlake.plans.streams import payload_digest
from feedlake.sources.tables import path_exists
from feedlake.streaming.ingest import decode_feed, feed_records

HORIZON_US = 24 * 3600 * 1_000_000

_KEPT = T.StructType([
    T.StructField("shardId", T.StringType()),
    T.StructField("sequenceNumber", T.StringType()),
    T.StructField("approximateArrivalTimestamp", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])
# What one bucket of a shard has met lately: its newest arrival and, per (partition key,
# payload) group, spans of arrivals, each from its first to its last record.
_SEEN = T.StructType([
    T.StructField("newest_us", T.LongType()),
    T.StructField("group_key", T.ArrayType(T.StringType())),
    T.StructField("start_us", T.ArrayType(T.LongType())),
    T.StructField("end_us", T.ArrayType(T.LongType())),
])


def _retry_filter(horizon_us: int):
    """The per-bucket function of :func:`drop_retries`, built as a closure so it
    ships to Python workers by value."""

    def _filter_retries(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Keep the new records of one bucket unless a record of their group that was
        read before arrived within the horizon of them."""
        newest, *known_spans = state.get if state.exists else (0, [], [], [])
        spans: dict[str, list[tuple]] = {}
        for group, start, end in zip(*known_spans):
            spans.setdefault(group, []).append((start, end))
        pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates("sequenceNumber").sort_values("_order")
        groups = pdf["partitionKey"].fillna("") + "\x00" + pdf["_digest"].fillna("")
        keep = []
        for group, arrival in zip(groups, pdf["_arrival_us"]):
            known = spans.get(group, [])
            near = [s for s in known if s[0] - horizon_us <= arrival <= s[1] + horizon_us]
            keep.append(not near)
            joined = [*near, (arrival, arrival)]
            spans[group] = [s for s in known if s not in near] + [(min(s[0] for s in joined), max(s[1] for s in joined))]
        newest = max(newest, int(pdf["_arrival_us"].max()))
        live = [(group, *s) for group, known in spans.items() for s in known if s[1] >= newest - 2 * horizon_us]
        state.update((newest, *([v if isinstance(v, str) else int(v) for v in column] for column in zip(*live))))
        yield pdf.loc[keep, ["shardId", "sequenceNumber", "approximateArrivalTimestamp", "data"]]

    return _filter_retries


def drop_retries(records: DataFrame, buckets: int | None = None) -> DataFrame:
    """Streaming filter of producer retries (see module notes).

    The records of a shard are grouped into ``buckets`` hash buckets of (partition
    key, payload digest), by default one per shuffle partition, so one Python call
    handles many retry groups while a hot partition key is still spread over all
    buckets.  A call gets one bucket of a micro-batch with its payloads, so give the
    source a limit on the bytes of a micro-batch.  A record may arrive however late; a
    retry is recognised if it arrived at most 24 hours before the newest one read from
    its shard."""
    setting = records.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    n = buckets or (int(setting) if str(setting).isdigit() else 200)
    digest = payload_digest()
    keyed = records.select(F.pmod(F.xxhash64("partitionKey", digest), F.lit(n)).alias("_bucket"), "partitionKey",
                           digest.alias("_digest"), "shardId", "sequenceNumber", "approximateArrivalTimestamp", "data",
                           F.unix_micros("approximateArrivalTimestamp").alias("_arrival_us"),
                           C.numeric_order_key("sequenceNumber").alias("_order"))
    return keyed.groupBy("shardId", "_bucket").applyInPandasWithState(
        _retry_filter(HORIZON_US), _KEPT, _SEEN, "append", GroupStateTimeout.NoTimeout)


def dedupe_ingest_posts(records: DataFrame, buckets: int | None = None) -> DataFrame:
    """Post records without producer retries, cleaned, with their record id."""
    kept = drop_retries(feed_records(records, "pin"), buckets)
    meta = ["shardId", "sequenceNumber", "approximateArrivalTimestamp"]
    kept = kept.withColumn("stream", F.lit(schemas.STREAMS["pin"]))
    return decode_feed(kept, "pin", keep=meta)


def posts_per_hour(records: DataFrame) -> DataFrame:
    """Streaming count of post records per UTC arrival hour and category."""
    cleaned = decode_feed(records, "pin", keep=["approximateArrivalTimestamp"])
    return (cleaned.groupBy(C.utc_hour_start("approximateArrivalTimestamp").alias("hour_start"), "category")
            .agg(F.count(F.lit(1)).alias("records")))


def store_changes(table: str):
    """foreachBatch function that stores the rows of a micro-batch as partition ``batch``
    of a plain Parquet table.  A micro-batch that runs again after a stop replaces its
    own partition, so nothing is lost or repeated."""
    def store(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    return store


def _stored(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Rows of all micro-batches so far; none before the first."""
    schema = f"{schema}, batch bigint"
    return spark.read.schema(schema).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], schema)


def current_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Counts as of the last stored micro-batch, from a table of changed counts."""
    changes = _stored(spark, table, "hour_start timestamp, category string, records bigint")
    return changes.groupBy("hour_start", "category").agg(F.max_by("records", "batch").alias("records"))


RECORD_ID = ["approximateArrivalTimestamp", "sequenceNumber", "shardId"]
POST_ORDER = ["approximateArrivalTimestamp", "_seq", "shardId"]


def store_latest_posts(table: str):
    """foreachBatch function that merges a micro-batch of cleaned post rows with their
    record id into the table that :func:`latest_posts` reads.  Only the latest row of each
    key in the micro-batch is written; the rows of earlier ones stay as they are, so the
    cost follows the new records, not the table."""
    changes = store_changes(table)

    def store(rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn("_seq", C.numeric_order_key("sequenceNumber"))
        changes(latest_per_key(rows, "ind", POST_ORDER, [*schemas.CLEAN_PIN_COLUMNS, *POST_ORDER]), batch_id)
    return store


def latest_posts(spark: SparkSession, table: str) -> DataFrame:
    """The latest cleaned row per post key, as of the last stored micro-batch."""
    posts = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CLEAN_PIN.fields)
    rows = _stored(spark, table, f"{posts}, approximateArrivalTimestamp timestamp, _seq string, shardId string")
    return latest_per_key(rows, "ind", POST_ORDER, schemas.CLEAN_PIN_COLUMNS)
