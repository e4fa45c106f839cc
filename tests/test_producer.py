"""Producer, envelope and proxy jobs against plain-Python brute force and
exact round trips."""

from __future__ import annotations

import base64
import datetime as dt
import json
import math

import pytest

from feedlake import schemas
from feedlake.operators.ranking import key_at_rank, keys_at_positions
from feedlake.plans import producer
from feedlake.sources.tables import read_table
from tests.conftest import assert_same_rows, tables_dir

FEEDS = {"pin": "post_source", "geo": "location_source", "user": "profile_source"}


def sources(spark, folder):
    d = tables_dir(folder)
    return {f: read_table(spark, d, t) for f, t in FEEDS.items()}


def wire(v):
    """A source value as the producer writes it into JSON."""
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S") + (f".{v.microsecond:06d}" if v.microsecond else "")
    return v


def same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_envelope_round_trip(spark, folder):
    src = sources(spark, folder)
    encoded = {(r.topic, r.ind): r.body for r in producer.topic_envelope_encode(src).collect()}
    for feed, table in src.items():
        key = producer.SOURCE_KEYS[feed]
        for row in table.collect():
            body = json.loads(encoded[(schemas.TOPICS[feed], row[key])])
            value = body["records"][0]["value"]
            assert list(value) == table.columns
            assert all(same_value(value[c], wire(row[c])) for c in table.columns)


def test_put_records_round_trip(spark):
    src = sources(spark, "odd")
    puts = producer.stream_put_records_encode(src).collect()
    assert len(puts) == sum(t.count() for t in src.values())
    rows = {(f, r[producer.SOURCE_KEYS[f]]): r for f, t in src.items() for r in t.collect()}
    for p in puts:
        assert "\n" not in p.data
        feed = p.stream.rsplit("-", 1)[1]
        value = json.loads(base64.b64decode(p.data).decode("utf-8"))
        row = rows[(feed, p.ind)]
        assert p.partition_key == str(p.ind)
        assert all(same_value(value[c], wire(row[c])) for c in row.asDict())


def test_aligned_sample_matches_ranks(spark):
    src = sources(spark, "sf0.01")
    got = producer.aligned_sample(spark, src["pin"], src["geo"], src["user"], 500, 7).collect()
    keys = {f: sorted(r[0] for r in t.select(producer.SOURCE_KEYS[f]).collect()) for f, t in src.items()}
    assert [r.draw for r in got] == list(range(500))
    n = len(keys["pin"])
    for r in got:
        assert 0 <= r.position < n
        for f, col in (("pin", "post_index"), ("geo", "location_ind"), ("user", "profile_ind")):
            expected = keys[f][r.position] if r.position < len(keys[f]) else None
            assert r[col] == expected
    again = producer.aligned_sample(spark, src["pin"], src["geo"], src["user"], 500, 7).collect()
    assert again == got
    other = producer.aligned_sample(spark, src["pin"], src["geo"], src["user"], 500, 8).collect()
    assert [r.position for r in other] != [r.position for r in got]
    quarters = [sum(1 for r in got if q * n / 4 <= r.position < (q + 1) * n / 4) for q in range(4)]
    assert min(quarters) > 75                   # close to uniform: about 125 each


def test_offset_lookup(spark):
    post = sources(spark, "sf0.001")["pin"]
    ordered = sorted(post.collect(), key=lambda r: r["index"])
    for k, n in ((0, 1), (5, 3), (len(ordered) - 2, 5), (len(ordered), 1)):
        got = producer.offset_row_lookup(post, k, n).collect()
        assert got == ordered[k:k + n]


def test_keys_at_a_few_positions(spark):
    keys = [None, None, -5, 0, 0, 0, 3, *range(100, 1100), 2**62]
    table = spark.createDataFrame([(k,) for k in reversed(keys)], "key long")
    for asked in ([0, 2, 5, 500, len(keys) - 1], [3], [-1, len(keys)], []):
        got = {r["position"]: r["key"] for r in keys_at_positions(table, "key", asked, ranges=2**52).collect()}
        assert {n for n in asked if 0 <= n < len(keys)} <= set(got)
        assert got == {n: keys[n] for n in got} and len(got) < 1100
    assert keys_at_positions(table.limit(0), "key", [0]).count() == 0
    spread = spark.range(100_000).withColumnRenamed("id", "key")
    found = keys_at_positions(spread, "key", [7, 50_000])
    assert found.count() == 20 and found.where("key != position").count() == 0     # the rest was never sorted


def test_key_at_rank(spark):
    keys = [-5, 0, 0, 3, 3, 3, 10**12, 2**62]       # far apart, with repeats
    table = spark.createDataFrame([(k,) for k in [*keys, None]], "key long")
    assert [key_at_rank(table, "key", n) for n in (-1, 0, 2, 5, 7, 8)] == [None, -5, 0, 3, 2**62, None]


def typed(value, field):
    if field.dataType.simpleString() == "bigint":
        return value if isinstance(value, int) and not isinstance(value, bool) and -2**63 <= value < 2**63 else None
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, (bool, dict, list)):
        return None
    return json.dumps(value)


def brute_decode(requests, topic):
    out = []
    for r in requests:
        if r.topic != topic:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("records"), list):
            continue
        for i, rec in enumerate(body["records"]):
            value = rec.get("value") if isinstance(rec, dict) else None
            value = value if isinstance(value, dict) else {}
            out.append((r.request_id, i, *[typed(value.get(f.name), f) for f in schemas.RAW_PIN.fields]))
    return out


def brute_quarantine(rec):
    data = bytes(rec.data)
    key = "index" if rec.stream.endswith("-pin") else "ind"
    if not data:
        return "unparsable"
    try:
        value = json.loads(data.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "unparsable"
    if not isinstance(value, dict):
        return "unparsable"
    k = value.get(key)
    if not isinstance(k, int) or isinstance(k, bool) or not -2**63 <= k < 2**63:
        return "bad_key"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_quarantine_matches_brute_force(spark, folder):
    from feedlake.plans.streams import stream_decode_quarantine
    records = read_table(spark, tables_dir(folder), "stream_records")
    expected = [(r.stream, r.shardId, r.sequenceNumber, r.partitionKey, brute_quarantine(r))
                for r in records.collect()]
    got = stream_decode_quarantine(records).collect()
    assert_same_rows(got, [e for e in expected if e[-1] is not None])
    assert got


def test_sampled_messages_are_the_rows_at_the_drawn_positions(spark, scratch):
    src = sources(spark, "sf0.001")
    n = src["pin"].count()
    sample = {r.draw: r for r in producer.aligned_sample(spark, src["pin"], src["geo"], src["user"], n, 3).collect()}
    rows = {f: {r[producer.SOURCE_KEYS[f]]: r for r in t.collect()} for f, t in src.items()}
    got = producer.sampled_feed_messages(spark, src, n, 3).collect()
    column = {"pin": "post_index", "geo": "location_ind", "user": "profile_ind"}
    expected_count = sum(1 for d in sample.values() for f in column if d[column[f]] is not None)
    assert len(got) == expected_count
    for m in got:
        feed = m.topic.rsplit(".", 1)[1]
        assert m.ind == sample[m.draw][column[feed]]
        value = json.loads(m.value)
        row = rows[feed][m.ind]
        assert all(same_value(value[c], wire(row[c])) for c in row.asDict())
