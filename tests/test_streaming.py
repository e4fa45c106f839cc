"""Streaming jobs against their batch definitions, over micro-batches of
several files, with restarts."""

from __future__ import annotations

import os
import time
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlake import jobs, schemas
from feedlake.functions import columns as C
from feedlake.operators.keyed import latest_per_key
from feedlake.sources.tables import job_location
from feedlake.streaming import ingest, source, stateful
from tests.conftest import assert_same_rows, tables_dir

PARTS = 4


def records_table(spark):
    return spark.read.schema(schemas.STREAM_RECORD).parquet(os.path.join(tables_dir("sf0.01"), "stream_records.parquet"))


def write_parts(spark, folder, parts=PARTS, only=None):
    """Split the records by arrival time into ``parts`` files, written one
    after another so the stream reads them in that order."""
    recs = records_table(spark)
    stats = recs.select(F.unix_micros(F.min("approximateArrivalTimestamp")),
                        F.unix_micros(F.max("approximateArrivalTimestamp"))).first()
    lo, hi = stats[0], stats[1] + 1
    step = (hi - lo) // parts + 1
    us = F.unix_micros("approximateArrivalTimestamp")
    for i in (only if only is not None else range(parts)):
        part = recs.where((us >= lo + i * step) & (us < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


@pytest.fixture(scope="module", params=["in_order", "reversed"])
def arrival_order(request):
    return request.param


@pytest.fixture(scope="module")
def parts_dir(spark, tmp_path_factory, arrival_order):
    """Records in four files, read one per micro-batch, either in arrival
    order or newest first (every record of a later batch is then late)."""
    folder = str(tmp_path_factory.mktemp("records"))
    order = list(range(PARTS)) if arrival_order == "in_order" else list(reversed(range(PARTS)))
    write_parts(spark, folder, only=order)
    return folder


def unique(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:8]}"


def stream(spark, folder):
    return source.record_stream(spark, folder, max_files_per_trigger=1)


@pytest.mark.parametrize("feed", ["pin", "geo", "user"])
def test_ingest_equals_batch_cleaning(spark, parts_dir, scratch, feed):
    got = ingest.run_to_table(ingest.decode_feed(stream(spark, parts_dir), feed), unique(f"t_ingest_{feed}"),
                              f"{scratch}/table", f"{scratch}/ckpt")
    expected = ingest.decode_feed(records_table(spark), feed)
    assert_same_rows(got.collect(), expected.collect())
    assert got.columns == schemas.CLEAN_COLUMNS[feed]


def test_restart_loses_and_repeats_nothing(spark, scratch):
    folder = f"{scratch}/records"
    write_parts(spark, folder, only=[0, 1])
    table, ckpt, name = f"{scratch}/table", f"{scratch}/ckpt", unique("t_restart")

    def run():
        return ingest.run_to_table(ingest.decode_feed(stream(spark, folder), "pin"),
                                   name, table, ckpt).count()
    first = run()
    assert run() == first                       # no new input: nothing added
    write_parts(spark, folder, only=[2])
    total = ingest.decode_feed(spark.read.schema(schemas.STREAM_RECORD).parquet(folder), "pin").count()
    assert total > first
    assert run() == total                        # the new file's rows added once, nothing repeated


def test_replay_refuses_used_sinks_and_resumes_its_own(spark, parts_dir, scratch):
    df = ingest.decode_feed(stream(spark, parts_dir), "pin")
    expected = ingest.decode_feed(records_table(spark), "pin").count()
    used_ckpt = f"{scratch}/used"
    ingest.run_to_table(df, unique("t_used"), f"{scratch}/used_table", used_ckpt)
    with pytest.raises(ingest.ReplayRefused):
        ingest.replay_to_new_table(df, unique("t_r1"), f"{scratch}/r1", used_ckpt)
    with pytest.raises(ingest.ReplayRefused):
        ingest.replay_to_new_table(df, unique("t_r2"), f"{scratch}/used_table", f"{scratch}/fresh")
    r3 = unique("t_r3")
    assert ingest.replay_to_new_table(df, r3, f"{scratch}/r3", f"{scratch}/c3").count() == expected
    assert ingest.replay_to_new_table(df, r3, f"{scratch}/r3", f"{scratch}/c3").count() == expected


def brute_force_retries(pdf: pd.DataFrame) -> set:
    pdf = pdf.drop_duplicates(["shardId", "sequenceNumber"]).copy()
    pdf["_us"] = pdf["us"]
    pdf["_o"] = pdf["sequenceNumber"].str.zfill(128)
    pdf["_d"] = pdf["data"].apply(bytes)
    kept = set()
    order = ["read", "_o"] if "read" in pdf else ["_o"]
    for _, g in pdf.sort_values(order).groupby(["partitionKey", "_d"], sort=False):
        read = []
        for us, shard, seq in zip(g["_us"], g["shardId"], g["sequenceNumber"]):
            if all(abs(us - r) > stateful.HORIZON_US for r in read):
                kept.add((shard, seq))
            read.append(us)
    return kept


def test_retry_filter_matches_brute_force(spark, parts_dir, arrival_order, scratch):
    out = ingest.run_to_table(stateful.dedupe_ingest_posts(stream(spark, parts_dir)),
                              unique("t_dedupe"),
                              f"{scratch}/table", f"{scratch}/ckpt")
    pins = records_table(spark).where(F.col("stream") == "socialfeed-pin") \
        .withColumn("us", F.unix_micros("approximateArrivalTimestamp")).toPandas()
    us = records_table(spark).select(F.unix_micros("approximateArrivalTimestamp").alias("us")).toPandas()["us"]
    part = (pins["us"] - us.min()) // ((us.max() + 1 - us.min()) // PARTS + 1)        # as write_parts cuts them
    expected = brute_force_retries(pins.assign(read=part if arrival_order == "in_order" else -part))
    got = {(r[0], r[1]) for r in out.select("shardId", "sequenceNumber").collect()}
    assert out.count() == len(got)
    if arrival_order == "in_order":
        assert got == expected
    else:
        # A retry may stay if it arrived over a day before a record read earlier from its shard.
        late = {(r.shardId, r.sequenceNumber) for r in pins.assign(part=part).itertuples()
                if (pins["us"][(pins["shardId"] == r.shardId) & (part > r.part)] > r.us + stateful.HORIZON_US).any()}
        assert expected <= got and got - expected <= late
    content = {(r.shardId, r.sequenceNumber): (r.partitionKey, bytes(r.data)) for r in pins.itertuples()}
    assert {content[i] for i in got} == set(content.values())           # nothing unique is lost
    assert out.columns[:3] == ["shardId", "sequenceNumber", "approximateArrivalTimestamp"]


def test_hourly_counts_match_batch(spark, parts_dir, scratch):
    query = (stateful.posts_per_hour(stream(spark, parts_dir)).writeStream.outputMode("update")
             .option("checkpointLocation", f"{scratch}/ckpt")
             .foreachBatch(stateful.store_changes(f"{scratch}/table")).trigger(availableNow=True).start())
    query.awaitTermination()
    got = stateful.current_hourly_counts(spark, f"{scratch}/table")
    batch = (ingest.decode_feed(records_table(spark), "pin", keep=["approximateArrivalTimestamp"])
             .groupBy(C.utc_hour_start("approximateArrivalTimestamp").alias("h"), "category").count())
    assert_same_rows(got.select("hour_start", "category", "records").collect(), batch.collect())


def test_latest_state_matches_batch(spark, parts_dir, scratch):
    keep = ["approximateArrivalTimestamp", "sequenceNumber", "shardId"]
    query = (ingest.decode_feed(stream(spark, parts_dir), "pin", keep=keep).writeStream
             .option("checkpointLocation", f"{scratch}/ckpt")
             .foreachBatch(stateful.store_latest_posts(f"{scratch}/table")).trigger(availableNow=True).start())
    query.awaitTermination()
    got = stateful.latest_posts(spark, f"{scratch}/table")
    batch = ingest.decode_feed(records_table(spark), "pin", keep=keep) \
        .withColumn("_seq", C.numeric_order_key("sequenceNumber"))
    expected = latest_per_key(batch, "ind", ["approximateArrivalTimestamp", "_seq", "shardId"],
                              schemas.CLEAN_PIN_COLUMNS)
    cols = schemas.CLEAN_PIN_COLUMNS
    assert_same_rows(got.select(*cols).collect(), expected.select(*cols).collect())


def test_quarantine_stream_matches_batch(spark, parts_dir, scratch):
    got = ingest.run_to_table(ingest.quarantine_records(stream(spark, parts_dir)), unique("t_quarantine"),
                              f"{scratch}/table", f"{scratch}/ckpt")
    expected = ingest.quarantine_records(records_table(spark))
    assert_same_rows(got.collect(), expected.collect())
    assert got.count() > 0


def test_a_table_name_bound_elsewhere_is_refused(spark, scratch):
    name = unique("t_bound")
    ingest.ensure_table(spark, name, schemas.CLEAN_GEO, f"{scratch}/a")
    ingest.ensure_table(spark, name, schemas.CLEAN_GEO, f"{scratch}/a")          # same place: kept
    with pytest.raises(ValueError):
        ingest.ensure_table(spark, name, schemas.CLEAN_GEO, f"{scratch}/b")


def run_available(df, scratch, sink):
    """Run a streaming DataFrame on what is available, with a fixed checkpoint."""
    query = sink(df.writeStream.option("checkpointLocation", f"{scratch}/ckpt")).trigger(availableNow=True).start()
    query.awaitTermination()


def test_stateful_jobs_resume_after_a_stop(spark, scratch):
    folder = f"{scratch}/records"
    write_parts(spark, folder, only=[0, 1])
    jobs_ = {
        "hourly": (lambda s: stateful.posts_per_hour(s),
                   lambda w, d: w.outputMode("update").foreachBatch(stateful.store_changes(d))),
        "latest": (lambda s: ingest.decode_feed(s, "pin", keep=["approximateArrivalTimestamp", "sequenceNumber",
                                                                 "shardId"]),
                   lambda w, d: w.foreachBatch(stateful.store_latest_posts(d))),
        "retries": (lambda s: stateful.dedupe_ingest_posts(s),
                    lambda w, d: w.format("parquet").option("path", d)),
    }
    for step in (0, 1):
        if step == 1:
            write_parts(spark, folder, only=[2, 3])
        for name, (build, sink) in jobs_.items():
            out = f"{scratch}/{name}"
            run_available(build(stream(spark, folder)), f"{scratch}/{name}_", lambda w, o=out, s=sink: s(w, o))
    latest = stateful.latest_posts(spark, f"{scratch}/latest")
    recs = spark.read.schema(schemas.STREAM_RECORD).parquet(folder)
    hourly = stateful.current_hourly_counts(spark, f"{scratch}/hourly")
    batch = (ingest.decode_feed(recs, "pin", keep=["approximateArrivalTimestamp"])
             .groupBy(C.utc_hour_start("approximateArrivalTimestamp"), "category").count())
    assert_same_rows(hourly.collect(), batch.collect())
    keep = ["approximateArrivalTimestamp", "sequenceNumber", "shardId"]
    expected = latest_per_key(ingest.decode_feed(recs, "pin", keep=keep)
                              .withColumn("_seq", C.numeric_order_key("sequenceNumber")),
                              "ind", ["approximateArrivalTimestamp", "_seq", "shardId"], schemas.CLEAN_PIN_COLUMNS)
    cols = schemas.CLEAN_PIN_COLUMNS
    assert_same_rows(latest.select(*cols).collect(), expected.select(*cols).collect())
    kept = spark.read.parquet(f"{scratch}/retries").select("shardId", "sequenceNumber").collect()
    pins = recs.where(F.col("stream") == "socialfeed-pin") \
        .withColumn("us", F.unix_micros("approximateArrivalTimestamp")).toPandas()
    assert {(r[0], r[1]) for r in kept} == brute_force_retries(pins) and len(kept) == len(set(kept))


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_all_feeds_and_the_quarantine_resume(spark, scratch, fmt):
    folder, name = f"{scratch}/records", unique("t_all")
    write_parts(spark, folder, only=[0, 1])
    for more in ([2, 3], []):
        for query in ingest.ingest_all_feeds(stream(spark, folder), name, f"{scratch}/tables", fmt).values():
            query.awaitTermination()
        got = ingest.all_feed_rows(spark, f"{scratch}/tables", fmt)
        records = spark.read.schema(schemas.STREAM_RECORD).parquet(folder)
        expected = {t: ingest.decode_feed(records, f) for t, f in ingest.FEED_TABLES.items()}
        expected["quarantine"] = ingest.quarantine_records(records)
        for table, rows in expected.items():
            assert_same_rows(got.where(F.col("table_name") == table).select(*rows.columns).collect(), rows.collect())
            assert spark.table(f"{name}_{table}").count() == rows.count()
        if more:
            write_parts(spark, folder, only=more)


def test_retry_chains_across_micro_batches(spark, scratch):
    """Chains of retries spanning micro-batches, a hot group and a re-delivered
    copy: only the first record of each chain is kept."""
    import datetime as dt
    import json
    base = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    seq = iter(range(10_000_000))

    def rec(key, index, hours, copy_of=None):
        data = bytearray(json.dumps({"index": index, "title": "t"}).encode())
        s = copy_of if copy_of is not None else str(next(seq))
        return (key, data, "socialfeed-pin", "shard-0", s, base + dt.timedelta(hours=hours))
    # Made-up records.  Group (a, 1): 0, 10, 20 | 30, 50 | 80, 103.9 hours, one
    # chain until 50 hours, then a new one at 80.  Group (a, 2) once.  Group
    # (b, 3): 1500 retries a minute apart, and a copy of its first record later.
    batches = [[rec("a", 1, 0), rec("a", 1, 10), rec("a", 1, 20), rec("a", 2, 5)]
               + [rec("b", 3, m / 60) for m in range(1500)],
               [rec("a", 1, 30), rec("a", 1, 50), rec("b", 3, 0, copy_of="4")],
               [rec("a", 1, 80), rec("a", 1, 103.9), rec("c", 4, 100)]]
    folder = f"{scratch}/records"
    for rows in batches:
        spark.createDataFrame(rows, schemas.STREAM_RECORD).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    pdf = pd.DataFrame([r for rows in batches for r in rows],
                       columns=["partitionKey", "data", "stream", "shardId", "sequenceNumber", "ts"])
    pdf["us"] = pdf["ts"].map(lambda t: int(t.timestamp() * 1_000_000))
    expected = brute_force_retries(pdf)
    assert len(expected) == 5
    for buckets in (None, 3):
        out = ingest.run_to_table(stateful.dedupe_ingest_posts(stream(spark, folder), buckets=buckets),
                                  unique("t_chains"), f"{scratch}/table{buckets}", f"{scratch}/ckpt{buckets}")
        got = [(r[0], r[1]) for r in out.select("shardId", "sequenceNumber").collect()]
        assert sorted(got) == sorted(expected)


class KeptState:
    """Stands in for a group's state in a direct call."""
    exists = False

    def update(self, value):
        self.get, self.exists = value, True


def test_replayed_history_leaves_two_days_of_state():
    day, state, kept = stateful.HORIZON_US, KeptState(), 0
    decide = stateful._retry_filter(day)
    for n in range(365):
        numbers = [2 * n, 2 * n + 1]
        rows = pd.DataFrame({"shardId": "s", "sequenceNumber": [str(i) for i in numbers], "_order": [f"{i:9}" for i in numbers],
                             "partitionKey": "k", "_digest": f"payload {n}", "_arrival_us": [n * day, n * day + 60],
                             "approximateArrivalTimestamp": None, "data": b""})
        kept += sum(map(len, decide(("s", 0), iter([rows]), state)))
        assert len(state.get[1]) <= 3
    assert kept == 365


def test_a_backlog_runs_as_several_batches(spark, scratch):
    write_parts(spark, f"{scratch}/in/stream_records.parquet")
    spark.conf.set("feedlake.stream.batchBytes", "1")
    try:
        got = jobs.stream_ingest_posts(spark, f"{scratch}/in")
    finally:
        spark.conf.unset("feedlake.stream.batchBytes")
    batches = os.listdir(f"{job_location(spark, 'stream_ingest_posts', f'{scratch}/in')}/checkpoint/commits")
    assert len([b for b in batches if b.isdigit()]) == PARTS
    assert_same_rows(got.collect(), ingest.decode_feed(records_table(spark), "pin").collect())


def test_a_repeated_micro_batch_changes_nothing(spark, scratch):
    posts = ingest.decode_feed(records_table(spark), "pin", keep=stateful.RECORD_ID)
    assert stateful.latest_posts(spark, f"{scratch}/table").count() == 0
    store = stateful.store_latest_posts(f"{scratch}/table")
    store(posts, 0)
    once = stateful.latest_posts(spark, f"{scratch}/table").collect()
    store(posts.limit(100), 1)                    # read twice: nothing newer
    store(posts.limit(0), 2)
    store(posts, 0)                               # run again after a stop
    assert once and len({r["ind"] for r in once}) == len(once)
    assert_same_rows(stateful.latest_posts(spark, f"{scratch}/table").collect(), once)
