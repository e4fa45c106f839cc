"""The serving table: the current row of each post from both paths, the topic
archive and the record streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions import columns as C
from feedlake.operators import cleaning
from feedlake.operators.keyed import latest_per_key
from feedlake.plans.posts import ENRICHED_SOURCES, MESSAGE_COLUMNS
from feedlake.sources.archive import clean_feed
from feedlake.streaming.ingest import feed_records

# What decides which row of a key is current: any streamed row before any archived one.
_STREAM_ORDER = ["approximateArrivalTimestamp", "_sequence", "shardId"]
_ORDER = ["_streamed", *_STREAM_ORDER, "message_offset", "topic_partition", "topic"]


def current_rows(archive: DataFrame, records: DataFrame, feed: str) -> DataFrame:
    """One cleaned row per key of a feed, and whether it came through the stream."""
    columns = ENRICHED_SOURCES[feed]
    archived = clean_feed(archive, feed, MESSAGE_COLUMNS, columns).withColumn("_streamed", F.lit(False))
    arrivals = ["approximateArrivalTimestamp", "sequenceNumber", "shardId"]
    streamed = (cleaning.clean_messages(feed_records(records, feed), feed, C.payload_text("data"), arrivals, columns)
                .withColumn("_sequence", C.numeric_order_key("sequenceNumber")).drop("sequenceNumber")
                .withColumn("_streamed", F.lit(True)))
    both = archived.unionByName(streamed, allowMissingColumns=True).withColumn("ind", F.col("ind").cast("long"))
    return latest_per_key(both, "ind", _ORDER, [*columns, "_streamed"])


def serving_posts(archive: DataFrame, records: DataFrame) -> DataFrame:
    """One wide row per post key seen in either path; location and profile columns are
    NULL where neither path has them.  ``post_path`` tells where the post row came from.

    Both paths of a feed are reduced in one aggregation, whose partitioning by key also
    serves the joins."""
    pin, geo, user = [current_rows(archive, records, f) for f in ("pin", "geo", "user")]
    return (pin.join(geo.drop("_streamed"), "ind", "left").join(user.drop("_streamed"), "ind", "left")
            .select("ind", "title", "category", "poster_name", "follower_count", "country",
                    F.col("timestamp").alias("post_time"), F.get("coordinates", F.lit(0)).alias("latitude"),
                    F.get("coordinates", F.lit(1)).alias("longitude"), "user_name", "age", "date_joined",
                    F.when(F.col("_streamed"), "stream").otherwise("archive").alias("post_path")))
