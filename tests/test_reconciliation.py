"""Keys delivered through only one transport, and each poster's country reach
per month, on small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt
import json

from feedlake import schemas
from feedlake.plans import posts, quality

UTC = dt.timezone.utc
HOT = 500


def archive_rows(spark):
    # Made-up archived messages: copies, a hot key, dirt and an unknown topic.
    rows = [("socialfeed.pin", 0, 0, json.dumps({"index": 1})),
            ("socialfeed.pin", 0, 0, json.dumps({"index": 1})),
            ("socialfeed.pin", 1, 0, json.dumps({"index": 1})),
            ("socialfeed.geo", 0, 3, json.dumps({"ind": 1})),
            ("socialfeed.pin", 0, 4, "not json"),
            ("socialfeed.pin", 0, 5, json.dumps({"index": "7"})),
            ("socialfeed.pin", 0, 6, json.dumps([1, 2])),
            ("socialfeed.user", 0, 7, json.dumps({"index": 4})),
            ("socialfeed.other", 0, 8, json.dumps({"ind": 9}))]
    rows += [("socialfeed.pin", 2, 100 + i, json.dumps({"index": 2})) for i in range(HOT)]
    return spark.createDataFrame(rows, schemas.TOPIC_ARCHIVE)


def record_rows(spark):
    # Made-up stream records: a copy, an empty payload, an unknown stream.
    t = dt.datetime(2021, 3, 1, tzinfo=UTC)

    def rec(stream, seq, payload, shard="shard-0"):
        data = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
        return ("k", bytearray(data), stream, shard, seq, t)
    rows = [rec("socialfeed-pin", "1", {"index": 1}),
            rec("socialfeed-pin", "2", {"index": 3}),
            rec("socialfeed-pin", "2", {"index": 3}),
            rec("socialfeed-pin", "2", {"index": 3}, shard="shard-1"),
            rec("socialfeed-geo", "3", {"ind": 1}),
            rec("socialfeed-geo", "4", {"ind": 5}),
            rec("socialfeed-geo", "5", {"ind": 5}),
            rec("socialfeed-user", "6", {"ind": 4, "age": None}),
            rec("socialfeed-user", "7", b""),
            rec("socialfeed-user", "8", b"\xff\xfe"),
            rec("other-stream", "9", {"ind": 8})]
    return spark.createDataFrame(rows, schemas.STREAM_RECORD)


def test_keys_missing_from_one_transport(spark):
    got = [tuple(r) for r in quality.stream_archive_reconciliation(archive_rows(spark), record_rows(spark)).collect()]
    assert got == [("geo", 5, 0, 2, "archive"),
                   ("pin", 2, HOT, 0, "stream"),
                   ("pin", 3, 0, 2, "archive"),
                   ("user", 4, 0, 1, "archive")]


def test_country_reach_per_month(spark):
    def at(day, hour=12):
        return dt.datetime(2020, *day, hour, tzinfo=UTC)
    rows = [("A", at((1, 5)), "Chile"), ("A", at((1, 20)), "Chile"), ("A", at((1, 21)), "Peru"),
            ("A", at((2, 1), 0), "Chile"), ("A", at((3, 31), 23), "Kenya"), ("A", at((3, 15)), "Peru"),
            ("B", at((2, 10)), None), (None, at((2, 10)), "Chile"), ("B", None, "Chile"),
            ("B", at((2, 11)), "Chile")]
    enriched = spark.createDataFrame(rows, "poster_name string, post_time timestamp, country string")
    got = [tuple(r) for r in posts.poster_country_reach_trend(enriched).collect()]
    assert got == [("A", dt.date(2020, 1, 1), 3, 2, 2),
                   ("A", dt.date(2020, 2, 1), 1, 1, 0),
                   ("A", dt.date(2020, 3, 1), 2, 2, 1),
                   ("B", dt.date(2020, 2, 1), 1, 1, 1)]
