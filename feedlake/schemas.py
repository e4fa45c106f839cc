"""Declared schemas of the three feeds, their cleaned tables and the stream record.

Schemas are always declared, never inferred: inference costs an extra pass over
the input and silently changes types when the data changes.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw post fields in wire order; follower_count stays text until cleaning.
RAW_PIN = T.StructType([
    T.StructField("index", T.LongType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("poster_name", T.StringType()),
    T.StructField("follower_count", T.StringType()),
    T.StructField("tag_list", T.StringType()),
    T.StructField("is_image_or_video", T.StringType()),
    T.StructField("image_src", T.StringType()),
    T.StructField("downloaded", T.LongType()),
    T.StructField("save_location", T.StringType()),
    T.StructField("category", T.StringType()),
])

# Raw location fields in wire order; the posting time travels as text.
RAW_GEO = T.StructType([
    T.StructField("ind", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

# Raw author-profile fields in wire order; the sign-up time travels as text.
RAW_USER = T.StructType([
    T.StructField("ind", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("date_joined", T.StringType()),
])

RAW = {"pin": RAW_PIN, "geo": RAW_GEO, "user": RAW_USER}

# The field that carries the post key in each feed's messages.
KEY_FIELD = {"pin": "index", "geo": "ind", "user": "ind"}

# Cleaned column order of each feed (part of each table's definition).
CLEAN_PIN_COLUMNS = [
    "ind", "unique_id", "title", "description", "follower_count", "poster_name",
    "tag_list", "is_image_or_video", "image_src", "save_location", "category",
]
CLEAN_GEO_COLUMNS = ["ind", "country", "coordinates", "timestamp"]
CLEAN_USER_COLUMNS = ["ind", "user_name", "age", "date_joined"]
CLEAN_COLUMNS = {"pin": CLEAN_PIN_COLUMNS, "geo": CLEAN_GEO_COLUMNS, "user": CLEAN_USER_COLUMNS}

CLEAN_PIN = T.StructType([
    T.StructField("ind", T.IntegerType()),
    *[T.StructField(c, T.IntegerType() if c == "follower_count" else T.StringType())
      for c in CLEAN_PIN_COLUMNS[1:]],
])
CLEAN_GEO = T.StructType([
    T.StructField("ind", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    T.StructField("timestamp", T.TimestampType()),
])
CLEAN_USER = T.StructType([
    T.StructField("ind", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("date_joined", T.TimestampType()),
])
CLEAN = {"pin": CLEAN_PIN, "geo": CLEAN_GEO, "user": CLEAN_USER}

# Columns of the topic archive: one JSON message per row.
TOPIC_ARCHIVE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("message_offset", T.LongType()),
    T.StructField("value", T.StringType()),
])

# One record of a record stream, as a stream connector delivers it.
STREAM_RECORD = T.StructType([
    T.StructField("partitionKey", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("stream", T.StringType()),
    T.StructField("shardId", T.StringType()),
    T.StructField("sequenceNumber", T.StringType()),
    T.StructField("approximateArrivalTimestamp", T.TimestampType()),
])

# Topic and stream names of each feed.
TOPIC_PREFIX = "socialfeed"
TOPICS = {feed: f"{TOPIC_PREFIX}.{feed}" for feed in RAW}
STREAMS = {feed: f"{TOPIC_PREFIX}-{feed}" for feed in RAW}
