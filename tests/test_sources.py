"""Readers and writers on made-up rows with awkward text: quotes, commas,
line-free Unicode, empty strings and NULLs."""

from __future__ import annotations

import os
import uuid

# Made-up rows for the round trips below.
ROWS = [
    (1, 'plain', 1.5),
    (2, 'with, comma', -0.25),
    (3, 'with "quotes"', None),
    (4, "Côte d'Ivoire 🌿", 0.0),
    (5, None, 1e-7),
    (6, "  spaced  ", 180.5),
]


def test_broker_records_map_to_stream_records(spark):
    from feedlake import schemas
    from feedlake.streaming.source import broker_records
    # A made-up frame shaped like a broker source's rows.
    import datetime as dt
    df = spark.createDataFrame(
        [(bytearray(b"acct_1"), bytearray(b'{"index": 1}'), "socialfeed-pin", 2, 41, dt.datetime(2026, 11, 2))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = broker_records(df)
    assert got.schema.simpleString() == schemas.STREAM_RECORD.simpleString()
    row = got.first()
    assert (row.partitionKey, bytes(row.data), row.shardId, row.sequenceNumber) == \
        ("acct_1", b'{"index": 1}', "partition-000002", "41")
