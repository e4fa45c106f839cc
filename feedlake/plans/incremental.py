"""Scheduled incremental load of archived messages.

Each run cleans only the messages whose offset lies beyond what earlier
successful runs committed for their topic partition, appends them as a new
run folder, and then commits the largest offset it wrote per partition.
Readers see only committed runs, so a run that failed midway is invisible and
is simply redone by the next run (which reuses its number and overwrites its
files): no message is lost or written twice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.sources.archive import clean_feed
from feedlake.sources.tables import path_exists

OFFSET_COLUMNS = ["topic", "topic_partition", "message_offset"]


def committed_offsets(spark: SparkSession, root: str) -> DataFrame | None:
    """(run, topic, topic_partition, max_offset) of every committed run, or
    None before the first commit."""
    if not path_exists(spark, f"{root}/_commits"):
        return None
    return spark.read.parquet(f"{root}/_commits")


def _loaded(offsets: DataFrame) -> Column:
    """True for messages at or before their partition's offset in ``offsets``.  Topic
    partitions are few, so the condition is spelled out and reaches the scan."""
    done = offsets.groupBy("topic", "topic_partition").agg(F.max("max_offset").alias("done")).collect()
    return reduce(or_, [(F.col("topic") == r["topic"]) & (F.col("topic_partition") == r["topic_partition"])
                        & (F.col("message_offset") <= r["done"]) for r in done], F.lit(False))


def load_new_messages(spark: SparkSession, archive: DataFrame, root: str, feed: str = "pin") -> int | None:
    """Run one incremental load; returns the committed run number, or None
    when there was nothing new."""
    commits = committed_offsets(spark, root)
    run = 0
    if commits is not None:
        run = int(commits.agg(F.max("run")).first()[0]) + 1
        archive = archive.where(~_loaded(commits))
    fresh = clean_feed(archive, feed, keep=OFFSET_COLUMNS)
    data = f"{root}/data/run={run}"
    fresh.write.mode("overwrite").parquet(data)
    offsets = (spark.read.parquet(data).groupBy("topic", "topic_partition")
               .agg(F.max("message_offset").alias("max_offset")))
    if offsets.limit(1).count() == 0:
        return None
    offsets.write.mode("overwrite").parquet(f"{root}/_commits/run={run}")
    return run


def read_loaded(spark: SparkSession, root: str, feed: str = "pin") -> DataFrame:
    """The appended table: cleaned rows of every committed run."""
    commits = committed_offsets(spark, root)
    if commits is None:
        return spark.createDataFrame([], schemas.CLEAN[feed])
    runs = commits.select("run").distinct()
    return spark.read.parquet(f"{root}/data").join(runs, "run", "left_semi").select(*schemas.CLEAN_COLUMNS[feed])
