"""Jobs that set the source tables, the topic archive and the record streams side by
side: the serving table and the repair messages.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedlake import jobs, schemas
from feedlake.plans import resync
from feedlake.plans.serving import serving_posts
from tests.conftest import assert_same_rows, tables_dir


def message(feed, offset, partition=0, **row):
    return (schemas.TOPICS[feed], partition, offset, json.dumps(row))


def record(feed, hour, sequence, shard="s0", **row):
    at = dt.datetime(2026, 11, 2, hour, tzinfo=dt.timezone.utc)
    return ("k", bytearray(json.dumps(row).encode()), schemas.STREAMS[feed], shard, sequence, at)


def test_a_streamed_row_wins_then_the_latest(spark):
    archive = spark.createDataFrame([
        message("pin", 9, index=1, title="archived"), message("pin", 3, index=2, title="old"),
        message("pin", 4, index=2, title="low partition"), message("pin", 4, 1, index=2, title="new", category="art"),
        message("geo", 5, ind=1, country="Chad", latitude=1.5, longitude=2.5), message("geo", 6, ind=7, country="Peru"),
    ], schemas.TOPIC_ARCHIVE)
    records = spark.createDataFrame([
        record("pin", 1, "99", index=1, title="early"), record("pin", 2, "9", index=1, title="less"),
        record("pin", 2, "10", index=1, title="streamed"), record("pin", 2, "10", index=1, title="streamed"),
        record("pin", 2, "10", index=3), record("pin", 2, "11", title="no key"),
        record("user", 1, "1", ind=2, first_name="A", last_name="B", age=30),
    ], schemas.STREAM_RECORD)
    got = serving_posts(archive, records)
    assert_same_rows(got.select("ind", "title", "category", "country", "latitude", "user_name", "post_path").collect(), [
        (1, "streamed", None, "Chad", 1.5, None, "stream"), (2, "new", "art", None, None, "AB", "archive"),
        (3, None, None, None, None, None, "stream")])


def test_without_streams_the_serving_table_holds_the_enriched_posts(spark):
    tables = tables_dir("odd")
    archive = spark.read.schema(schemas.TOPIC_ARCHIVE).parquet(f"{tables}/topic_archive.parquet")
    got = serving_posts(archive, spark.createDataFrame([], schemas.STREAM_RECORD))
    expected = jobs.enriched_posts(spark, tables)
    assert_same_rows(got.join(expected, "ind", "left_semi").drop("post_path").collect(), expected.collect())


def test_archived_repairs_leave_nothing_to_repair(spark):
    tables = tables_dir("odd")
    names = {"pin": "post_source", "geo": "location_source", "user": "profile_source"}
    sources = {f: spark.read.parquet(f"{tables}/{n}.parquet") for f, n in names.items()}
    sources["geo"] = sources["geo"].withColumn("latitude", F.when(F.col("ind") % 7 == 0, float("nan"))
                                               .otherwise(F.col("latitude")))
    archive = spark.read.schema(schemas.TOPIC_ARCHIVE).parquet(f"{tables}/topic_archive.parquet")
    messages = resync.source_resync_messages(sources, archive)
    reasons = {r.reason for r in messages.select("reason").distinct().collect()}
    assert reasons == {"missing", "changed"}
    later = messages.select("topic", F.lit(0).alias("topic_partition"),
                            (F.lit(1 << 40) + F.col("ind")).alias("message_offset"), "value")
    assert resync.source_resync_messages(sources, archive.unionByName(later)).count() == 0


def test_only_missing_and_changed_rows_are_sent_again(spark):
    source = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1), 1.0, -0.0, "Chad"), (2, None, None, None, None),
         (3, dt.datetime(2020, 1, 1, 0, 0, 0, 5), 1.0, 2.0, ""), (4, None, 1.0, 1.0, "Peru")],
        "ind bigint, timestamp timestamp_ntz, latitude double, longitude double, country string")
    archive = spark.createDataFrame([
        message("geo", 1, ind=1, timestamp="2020-01-01T00:00:00.000000", latitude=1, longitude=0, country="Chad"),
        message("geo", 1, ind=2, timestamp="0000-00-00 00:00:00"), message("geo", 2, ind=4, country="Peru"),
        message("geo", 1, ind=4, latitude=1.0, longitude=1.0, country="Peru"),
        message("geo", 1, ind=3, timestamp="2020-01-01 00:00:00.000005", latitude=1.0, longitude=2.0, country=None),
    ], schemas.TOPIC_ARCHIVE)
    got = resync.resync_messages(source, archive, "geo").select("ind", "reason")
    assert_same_rows(got.collect(), [(3, "changed"), (4, "changed")])
    assert resync.resync_messages(source, archive.limit(0), "geo").where("reason = 'missing'").count() == 4
