"""The daily batch job: a full recompute from the topic archive or its folders.

The three feeds are cleaned once and written as Parquet.  What the reports need of
them is reduced to counted rows and bucketed by post key, so a key delivered very
often is one row, and none of the reports' joins shuffles a feed again.  Within a bucket
rows are sorted by time, so reports on some years skip the other row groups.  Then
the nine report tables are (re)written.
Running it again on the same archive gives the same tables.  Independent
writes are submitted as concurrent Spark jobs, so small stages of one report
do not leave the cluster idle while another waits.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.plans.report import REPORT_COLUMNS, REPORTS, counted_rows
from feedlake.sources.archive import clean_feed, clean_topic_folder


def _write_all(jobs: dict[str, DataFrame], root: str, parallel: int) -> None:
    def write(item):
        name, df = item
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, jobs.items()))


#: Column by which the buckets of a feed are sorted.
SORTED_BY = {"pin": "ind", "geo": "timestamp", "user": "date_joined"}


def store_counted(feed: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    """Store the counted rows of feed ``name`` at ``path``, bucketed by post key."""
    table = f"feedlake_counted_{name}_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    (counted_rows(feed, REPORT_COLUMNS[name]).repartition(buckets, "ind")
     .write.mode("overwrite").bucketBy(buckets, "ind").sortBy(SORTED_BY[name]).option("path", path).saveAsTable(table))
    return feed.sparkSession.table(table)


def write_reports(spark: SparkSession, feeds: dict[str, DataFrame], out_root: str,
                  parallel: int = 9) -> dict[str, DataFrame]:
    """Store the cleaned ``feeds`` in ``out_root/clean/<feed>``, their counted rows in
    ``out_root/counted/<feed>`` and every report in ``out_root/reports/<name>``; gives the
    stored reports by name."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store(feed: str) -> DataFrame:
        feeds[feed].write.mode("overwrite").parquet(f"{out_root}/clean/{feed}")
        return store_counted(spark.read.parquet(f"{out_root}/clean/{feed}"), feed, f"{out_root}/counted/{feed}", buckets)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counted = dict(zip(feeds, pool.map(store, feeds)))
    reports = {name: fn(*[counted[n] for n in needs]) for name, (fn, needs) in REPORTS.items()}
    _write_all(reports, f"{out_root}/reports", parallel)
    return {name: spark.read.parquet(f"{out_root}/reports/{name}") for name in REPORTS}


def batch_report(spark: SparkSession, archive: DataFrame, out_root: str, parallel: int = 9) -> DataFrame:
    """Clean the archive, write every report and return (report, rows) per report."""
    tables = write_reports(spark, {f: clean_feed(archive, f) for f in schemas.RAW}, out_root, parallel)
    counts = [table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
              for name, table in tables.items()]
    return reduce(DataFrame.unionByName, counts)


AMOUNTS = ["category_count", "follower_count", "number_users_joined"]


def topic_folder_reports(spark: SparkSession, topics_root: str, out_root: str, parallel: int = 9) -> DataFrame:
    """The daily job over JSON topic folders: clean every partition of the three topics,
    write every report and return all their rows in one list.

    ``amount`` is the report's count or follower figure; columns that a report lacks
    are NULL."""
    feeds = {f: clean_topic_folder(spark, topics_root, schemas.TOPICS[f], f) for f in schemas.RAW}
    lists = [table.select(F.lit(name).alias("report"), *[F.col(c).cast("long").alias("amount") if c in AMOUNTS else c
                                                         for c in table.columns])
             for name, table in write_reports(spark, feeds, out_root, parallel).items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), lists).select(
        "report", "country", "category", "poster_name", "age_group", "post_year", "amount", "median_follower_count")
