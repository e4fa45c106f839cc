"""Malformed input, made up for these tests: each reader keeps what is sound and
nothing else."""

import datetime as dt

from pyspark.sql import functions as F

from feedlake.functions import columns as C
from feedlake.operators.cleaning import clean_messages
from feedlake.plans.incremental import load_new_messages
from feedlake.plans.quality import malformed_messages
from feedlake.sources import tables
from feedlake.streaming import ingest, stateful


def test_only_complete_objects_are_read(spark):
    good = ['{"index":5,"title":"x"}', ' {"index":5}\n', '{"index":5,"more":{"a":[1]}}']
    bad = ['{"index":1},"x":1', '{"index":4},"value":{"index":9}', '{"index":5},', '{"index":5},null',
           '{"index":5},"feedlake_complete":true}', '{"index":5}],"x":[{"index":6}', '{"index":5} junk', '{"index":5}{"index":6}', '{"index":5}}', "{'index':5}", "5", "[1]", "", "{", '{"index":5', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "n int, value string")
    found = {r["n"]: r["ind"] for r in clean_messages(rows, "pin", keep=["n"]).collect()}
    assert found == {i: 5 if i < len(good) else None for i in range(len(good + bad))}
    objects = {r["n"]: r["o"] for r in rows.select("n", C.is_json_object("value").alias("o")).collect()}
    assert [bool(objects[i]) for i in range(len(objects))] == [True] * len(good) + [False] * len(bad)


def test_numbers_and_bytes(spark):
    row = spark.createDataFrame([("25\n", b'{"index":5,"title":"\xff"}', "25")], "a string, b binary, c string").select(
        C.lenient_int("a"), C.payload_text("b"), C.lenient_int("c")).first()
    assert tuple(row) == (None, None, 25)
    geo = spark.createDataFrame([('{"ind":1,"latitude":"NaN","longitude":2.5}',)], "value string")
    assert clean_messages(geo, "geo").first()["coordinates"] in (None, [None, None], [None, 2.5])


def test_sequence_numbers_of_any_length_sort_as_numbers(spark):
    numbers = ["9", "10", "010", "1" + "0" * 200, "9" * 150, "0"]
    found = spark.createDataFrame([(x,) for x in numbers], "s string").orderBy(C.numeric_order_key("s"), "s").collect()
    assert [r["s"] for r in found] == sorted(numbers, key=lambda x: (int(x), x))


def test_state_outlives_a_release(spark, monkeypatch):
    before = tables.job_location(spark, "some_job", "/in")
    assert before == tables.job_location(spark, "some_job", "/in") != tables.job_location(spark, "some_job", "/other")
    monkeypatch.setitem(tables.STATE_VERSIONS, "some_job", 2)
    assert tables.job_location(spark, "some_job", "/in") != before


def test_utc_time_in_the_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = spark.range(1).select(C.utc_wall_clock(F.timestamp_seconds(F.lit(1762063200))).alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == dt.datetime(2025, 11, 2, 6, 0)


def test_incremental_load_reads_new_messages_only(spark, scratch):
    schema = "topic string, topic_partition int, message_offset long, value string"
    rows = [("socialfeed.pin", p, o, '{"index":%d}' % o) for p in (0, 1) for o in range(5)]
    spark.createDataFrame(rows[:8], schema).write.parquet(f"{scratch}/a")
    assert load_new_messages(spark, spark.read.parquet(f"{scratch}/a"), f"{scratch}/out") == 0
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/b")
    assert load_new_messages(spark, spark.read.parquet(f"{scratch}/b"), f"{scratch}/out") == 1
    assert spark.read.parquet(f"{scratch}/out/data/run=1").count() == 2
    from feedlake.plans.incremental import _loaded, committed_offsets
    plan = spark.read.parquet(f"{scratch}/b").where(~_loaded(committed_offsets(spark, f"{scratch}/out")))
    assert "message_offset" in plan._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1]


def test_a_very_late_record_is_kept(spark, scratch):
    day = dt.datetime(2026, 11, 20, tzinfo=dt.timezone.utc)
    rows = [("k", b'{"index":1}', "1", day), ("k", b'{"index":2}', "2", day + dt.timedelta(hours=150)),
            ("k", b'{"index":3}', "3", day), ("k", b'{"index":2}', "4", day + dt.timedelta(hours=151))]
    schema = "partitionKey string, data binary, sequenceNumber string, approximateArrivalTimestamp timestamp"
    for i, row in enumerate(rows):
        (spark.createDataFrame([row], schema).withColumn("stream", F.lit("socialfeed-pin")).withColumn("shardId", F.lit("s"))
         .coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
    from feedlake.streaming.source import record_stream
    records = record_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    name = "late_" + scratch.rsplit("-", 1)[-1].lower().replace("_", "x")
    out = ingest.run_to_table(stateful.dedupe_ingest_posts(records), name, f"{scratch}/table", f"{scratch}/ckpt")
    assert sorted(r["ind"] for r in out.collect()) == [1, 2, 3]
