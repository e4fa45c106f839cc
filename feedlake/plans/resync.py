"""Repair of the topic archive: messages for source rows that it lacks or holds with
other values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.functions import columns as C
from feedlake.operators.keyed import latest_per_key
from feedlake.plans.posts import DELIVERY_ORDER, MESSAGE_COLUMNS
from feedlake.plans.producer import SOURCE_KEYS
from feedlake.sources.archive import raw_feed
from feedlake.sources.envelopes import row_value

_TIMES = ["timestamp", "date_joined"]


def _content(df: DataFrame, feed: str) -> Column:
    """SHA-256 digest of a row's values.  Source rows and parsed messages with equal
    values have equal digests: times compare in wire format, NaN and infinity are NULL."""
    def value(name: str) -> Column:
        c, kind = F.col(name), df.schema[name].dataType
        if isinstance(kind, T.DoubleType):
            return F.when(F.abs(c) < float("inf"), c + 0.0)       # also turns -0.0 into 0.0
        if isinstance(kind, T.TimestampNTZType):
            return C.wire_time(c)
        if isinstance(kind, T.TimestampType):
            return C.wire_time(C.utc_wall_clock(c))
        return C.wire_time(C.utc_wall_clock(C.parse_utc_timestamp(c))) if name in _TIMES else c
    return F.sha2(F.to_json(F.struct(*[value(n).alias(n) for n in schemas.RAW[feed].fieldNames()])), 256)


def resync_messages(source: DataFrame, archive: DataFrame, feed: str) -> DataFrame:
    """(topic, ind, reason, value) for each row of one source table whose key has no
    message ('missing') or whose latest message differs ('changed').  Of the archive,
    only keys and digests are shuffled."""
    key = SOURCE_KEYS[feed]
    raw = raw_feed(archive, feed, MESSAGE_COLUMNS)
    sent = latest_per_key(raw.select(*MESSAGE_COLUMNS, F.col(key).alias("ind"), _content(raw, feed).alias("_sent")),
                          "ind", DELIVERY_ORDER, ["ind", "_sent"])
    rows = source.select(F.col(key).cast("long").alias("ind"), _content(source, feed).alias("_content"),
                         row_value(source).alias("value"))
    reason = F.when(F.col("_sent").isNull(), "missing").when(F.col("_sent") != F.col("_content"), "changed")
    return (rows.join(sent, "ind", "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.lit(schemas.TOPICS[feed]).alias("topic"), "ind", "reason", "value"))


def source_resync_messages(sources: dict[str, DataFrame], archive: DataFrame) -> DataFrame:
    """The messages that bring the archive up to date with all source tables.  Once they
    are archived, with greater offsets, there are none."""
    return reduce(DataFrame.unionByName, [resync_messages(t, archive, f) for f, t in sources.items()])
