"""Ordered scans on made-up archives and records (one hot partition spread over
many chunks), and the approximate queries within their error bounds."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from feedlake import jobs
from feedlake.plans import quality, streams
from tests.conftest import assert_same_rows, duck, tables_dir


def test_offset_gaps_on_a_hot_partition(spark):
    rng = random.Random(3)
    rows, present = [], {}
    for topic, part, n in (("socialfeed.pin", 0, 30000), ("socialfeed.pin", 1, 500), ("socialfeed.geo", 0, 40)):
        offsets = sorted(rng.sample(range(n * 2), n))
        present[(topic, part)] = offsets
        rows += [(topic, part, o, "{}") for o in offsets]
        rows += [(topic, part, o, "{}") for o in offsets[:5]]          # identical repeats
    archive = spark.createDataFrame(rows, "topic string, topic_partition int, message_offset bigint, value string")
    expected = []
    for (topic, part), offsets in present.items():
        for a, b in zip(offsets, offsets[1:]):
            if b - a > 1:
                expected.append((topic, part, a + 1, b - 1, b - a - 1))
    got = quality.archive_offset_gaps(archive.repartition(16)).collect()
    assert_same_rows(got, expected)


def test_late_records_on_a_hot_shard(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 11, 2)
    rows, expected = [], []
    for stream, shard, n in (("socialfeed-pin", "shardId-000000000000", 20000),
                             ("socialfeed-pin", "shardId-000000000001", 300),
                             ("socialfeed-geo", "shardId-000000000000", 100)):
        latest = None
        for i in range(n):
            seq = str(49000000000000000000000000000000000000000000000000000000 + i * 7)
            t = base + dt.timedelta(seconds=i * 10 - (rng.randint(1, 5000) if rng.random() < 0.01 else 0))
            rows.append((f"k{i % 13}", b"x", stream, shard, seq, t))
            if latest is not None and t < latest:
                expected.append((stream, shard, seq, t, (latest - t) // dt.timedelta(milliseconds=1)))
            latest = t if latest is None else max(latest, t)
    rows += rows[:10]                                                   # records read twice
    records = spark.createDataFrame(rows, "partitionKey string, data binary, stream string, shardId string, "
                                          "sequenceNumber string, approximateArrivalTimestamp timestamp")
    got = streams.stream_late_records(records.repartition(16)).collect()
    assert len(expected) > 50
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follower_percentiles_within_bounds(spark, folder):
    tables = tables_dir(folder)
    con = duck(tables)
    from feedlake.plans.posts_sql import ENRICHED_CTE
    values = {}
    for country, fc in con.sql(ENRICHED_CTE + " SELECT country, follower_count FROM enriched "
                               "WHERE country IS NOT NULL AND follower_count IS NOT NULL").fetchall():
        values.setdefault(country, []).append(fc)
    got = jobs.follower_percentiles_by_country(spark, tables).collect()
    assert {r.country for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.country])
        n = len(vals)
        assert r.posts == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= n / 100 + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_poster_estimate_within_bounds(spark, folder):
    tables = tables_dir(folder)
    from feedlake.plans.posts_sql import ENRICHED_CTE
    exact = dict(duck(tables).sql(ENRICHED_CTE + " SELECT country, count(DISTINCT poster_name) FROM enriched "
                                  "WHERE country IS NOT NULL AND poster_name IS NOT NULL GROUP BY 1").fetchall())
    got = jobs.approx_distinct_posters_by_country(spark, tables).collect()
    assert {r.country for r in got} == set(exact)
    for r in got:
        assert abs(r.posters_estimate - exact[r.country]) <= 0.05 * exact[r.country]


def test_global_positions_with_clustered_keys(spark):
    from feedlake.operators.ranking import key_positions
    rng = random.Random(11)
    # Made-up keys: most packed into a narrow range, a few spread far apart.
    keys = rng.sample(range(1_000_000, 1_020_000), 15000) + rng.sample(range(0, 10**12, 997), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(16)
    got = {r.k: r.position for r in key_positions(df, "k").collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_follower_percentiles(spark, folder):
    from feedlake.plans import posts
    from feedlake.plans.posts_sql import ENRICHED_CTE
    tables = tables_dir(folder)
    values = {}
    for country, fc in duck(tables).sql(ENRICHED_CTE + " SELECT country, follower_count FROM enriched "
                                         "WHERE country IS NOT NULL AND follower_count IS NOT NULL").fetchall():
        values.setdefault(country, []).append(fc)
    enriched = jobs._enriched(spark, tables)
    got = posts.follower_percentiles_by_country(enriched, exact=True).collect()
    assert {r.country for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.country])
        assert r.posts == len(vals)
        assert [r.p25, r.p50, r.p75, r.p90] == [vals[math.ceil(q * len(vals)) - 1] for q in (0.25, 0.5, 0.75, 0.9)]
