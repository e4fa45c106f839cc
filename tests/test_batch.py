"""The daily recompute writes the same nine tables as the individual reports,
and running it again changes nothing."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from feedlake.plans import batch, report
from feedlake.sources.archive import clean_feed, read_topic_archive
from tests.conftest import assert_same_rows, tables_dir


def test_batch_report_tables_equal_the_reports(spark, scratch):
    archive = read_topic_archive(spark, f"{tables_dir('odd')}/topic_archive.parquet")
    summary = {r.report: r.rows for r in batch.batch_report(spark, archive, scratch).collect()}
    assert set(summary) == set(report.REPORTS)
    feeds = {f: clean_feed(archive, f) for f in ("pin", "geo", "user")}
    for name, (fn, needs) in report.REPORTS.items():
        written = spark.read.parquet(f"{scratch}/reports/{name}")
        assert_same_rows(written.collect(), fn(*[feeds[n] for n in needs]).collect())
        assert summary[name] == written.count()
    again = {r.report: r.rows for r in batch.batch_report(spark, archive, scratch).collect()}
    assert again == summary


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_joins_of_counted_feeds_shuffle_no_feed(spark, scratch, monkeypatch):
    """Between a feed's scan and its join there is no exchange, and time bounds reach the scan."""
    archive = read_topic_archive(spark, f"{tables_dir('sf0.001')}/topic_archive.parquet")
    counted = {f: batch.store_counted(clean_feed(archive, f), f, f"{scratch}/{f}", 4) for f in ("pin", "geo", "user")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name, (fn, needs) in report.REPORTS.items():
            if len(needs) == 2:
                text = plan(fn(*[counted[n] for n in needs]))
                # The last join of the text is one of two feeds; medians have another above it.
                feeds_join = text[text.rindex("SortMergeJoin"):]
                assert feeds_join.count("FileScan") == 2 and "Exchange" not in feeds_join, name
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    text = plan(report.category_counts_by_year(counted["pin"], counted["geo"]))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(timestamp,2018-01-01", text)


def test_buckets_are_sorted_by_time(spark, scratch):
    """So that the statistics of row groups tell which years they hold."""
    geo = spark.range(5000).select("id", F.timestamp_seconds(F.col("id") * 7919 % 5000 * 86400).alias("timestamp"),
                                   F.lit("x").alias("country")).withColumnRenamed("id", "ind")
    batch.store_counted(geo, "geo", f"{scratch}/geo", 2)
    files = spark.read.parquet(f"{scratch}/geo").select("timestamp", F.input_file_name().alias("file")).collect()
    for file in {r["file"] for r in files}:
        times = [r["timestamp"] for r in files if r["file"] == file]
        assert times == sorted(times)
