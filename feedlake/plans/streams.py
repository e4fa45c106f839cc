"""Analytics over raw stream records: shard load, hot partition keys, producer
retries, late arrivals, undecodable payloads and daily volume.

Record copies (equal stream, shard and sequence number) are identical rows.
Sequence numbers are decimal texts wider than any Spark number, so they are
ordered through a zero-padded text key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import columns as C
from feedlake.operators.scan import previous_max
from feedlake.operators.windows import top_k_per_group


def shard_load_by_stream(records: DataFrame) -> DataFrame:
    """Records, payload bytes and arrival span per stream shard."""
    return (records.groupBy("stream", "shardId")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(C.byte_length("data")).alias("data_bytes"),
                 F.min("approximateArrivalTimestamp").alias("first_arrival"),
                 F.max("approximateArrivalTimestamp").alias("last_arrival"))
            .orderBy("stream", "shardId"))


def hot_partition_keys(records: DataFrame, k: int = 10) -> DataFrame:
    """Top k partition keys of each stream by records, with their share.

    Counting is a partial aggregation; the per-stream top-k filter lets Spark
    keep only k rows per stream and input partition before the final shuffle.
    """
    counts = records.groupBy("stream", "partitionKey").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("stream").agg(F.sum("records").alias("_total"))
    top = top_k_per_group(counts, ["stream"], [F.col("records").desc(), F.col("partitionKey")], k)
    return (top.join(totals, "stream")
            .select("stream", F.col("rank").cast("int").alias("rank"), "partitionKey", "records",
                    (F.col("records") / F.col("_total")).alias("share"))
            .orderBy("stream", "rank"))


def payload_digest(data: Column | str = "data") -> Column:
    """SHA-256 of a payload: groups equal payloads without shuffling them."""
    return F.sha2(F.col(data) if isinstance(data, str) else data, 256)


def stream_retry_duplicates(records: DataFrame) -> DataFrame:
    """Groups of two or more records with equal stream, key and payload bytes.

    Payloads are compared through their SHA-256 digest and length, so the
    shuffle carries 40 bytes per record instead of the payload.
    """
    seq = C.numeric_order_key("sequenceNumber")
    recs = (records.select("stream", "partitionKey", "shardId", "sequenceNumber",
                           "approximateArrivalTimestamp",
                           payload_digest().alias("_digest"), C.byte_length("data").alias("_len"))
            .groupBy("stream", "partitionKey", "_digest", "_len", "shardId", "sequenceNumber")
            .agg(F.min("approximateArrivalTimestamp").alias("_arrival")))
    groups = (recs.groupBy("stream", "partitionKey", "_digest", "_len")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct(seq.alias("_k"), F.col("sequenceNumber").alias("_s"))).alias("_first"),
                   F.min("_arrival").alias("first_arrival"),
                   F.max("_arrival").alias("last_arrival")))
    return (groups.where(F.col("copies") >= 2)
            .select("stream", "partitionKey", F.col("_first._s").alias("first_sequence"), "copies",
                    "first_arrival", "last_arrival")
            .orderBy("stream", "partitionKey", "first_sequence"))


def stream_late_records(records: DataFrame) -> DataFrame:
    """Records that arrived before some record put earlier in the same shard.

    The running maximum arrival is computed with a chunked ordered scan, so a
    shard that carries a third of a stream is still split over many tasks.
    """
    recs = (records.groupBy("stream", "shardId", "sequenceNumber")
            .agg(F.min("approximateArrivalTimestamp").alias("approximateArrivalTimestamp"))
            .withColumn("_seq", C.numeric_order_key("sequenceNumber")))
    scanned = previous_max(recs, ["stream", "shardId"], "_seq", "approximateArrivalTimestamp", "_latest")
    late = scanned.where(F.col("approximateArrivalTimestamp") < F.col("_latest"))
    behind = F.floor((F.unix_micros("_latest") - F.unix_micros("approximateArrivalTimestamp")) / F.lit(1000))
    return (late.select("stream", "shardId", "sequenceNumber", "approximateArrivalTimestamp",
                        behind.cast("long").alias("behind_ms"))
            .orderBy("stream", "shardId", "sequenceNumber"))


def decode_problem(stream: Column | str = "stream", data: Column | str = "data") -> Column:
    """'unparsable' for an empty, non-UTF-8 or non-object payload, 'bad_key'
    for a missing, null or non-integer key field, else NULL."""
    stream = F.col(stream) if isinstance(stream, str) else stream
    data = F.col(data) if isinstance(data, str) else data
    text = C.payload_text(data)
    key = F.when(stream.endswith("-pin"), C.json_long_field(text, schemas.KEY_FIELD["pin"])) \
        .otherwise(C.json_long_field(text, schemas.KEY_FIELD["geo"]))
    return (F.when((F.octet_length(data) == 0) | ~F.is_valid_utf8(text) | ~C.is_json_object(text),
                   F.lit("unparsable"))
            .when(key.isNull(), F.lit("bad_key")))


def stream_decode_quarantine(records: DataFrame) -> DataFrame:
    """Stream records whose payload cannot be decoded or has no usable key."""
    return (records.select("stream", "shardId", "sequenceNumber", "partitionKey",
                           decode_problem().alias("reason"))
            .where(F.col("reason").isNotNull()))


def stream_daily_volume(records: DataFrame) -> DataFrame:
    """Records, payload bytes and distinct partition keys per stream and UTC day."""
    return (records.groupBy("stream", C.utc_date("approximateArrivalTimestamp").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(C.byte_length("data")).alias("data_bytes"),
                 F.count_distinct("partitionKey").alias("distinct_keys"))
            .orderBy("stream", "arrival_date"))


def unusable_share_by_hour(records: DataFrame) -> DataFrame:
    """Per stream and UTC arrival hour: records, unusable records (payload not
    decodable or without a usable key) and their share."""
    bad = decode_problem().isNotNull()
    return (records.groupBy("stream", C.utc_hour_start("approximateArrivalTimestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(bad).alias("unusable"))
            .withColumn("unusable_share", F.col("unusable") / F.col("records"))
            .orderBy("stream", "hour_start"))
