"""Batch/stream parity: the same payload lines cleaned once as a batch and once
as a stream must give the same multiset of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import cleaning
from feedlake.streaming.ingest import run_to_table
from feedlake.streaming.source import line_stream


def clean_lines(lines: DataFrame, feed: str = "pin") -> DataFrame:
    """Clean payload text lines (column ``value``) of one feed."""
    return cleaning.clean_messages(lines, feed, "value")


def multiset_diff(batch: DataFrame, stream: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct row of either input (NULLs equal) with its count in
    each: a single grouped pass over the union, no join on nullable keys."""
    def tag(df: DataFrame, in_batch: int) -> DataFrame:
        return df.select(*columns, F.lit(in_batch).alias("_b"), F.lit(1 - in_batch).alias("_s"))
    both = tag(batch, 1).unionByName(tag(stream, 0))
    return both.groupBy(*columns).agg(F.sum("_b").cast("long").alias("batch_rows"),
                                      F.sum("_s").cast("long").alias("stream_rows"))


def stream_batch_parity(spark: SparkSession, lines_path: str, work: str, name: str,
                        files_per_batch: int = 1, feed: str = "pin") -> DataFrame:
    """Clean the text lines under ``lines_path`` as a batch and as a stream of
    several micro-batches (``files_per_batch`` files each) and compare them."""
    batch = clean_lines(spark.read.text(lines_path), feed)
    stream = clean_lines(line_stream(spark, lines_path, files_per_batch), feed)
    streamed = run_to_table(stream, name, f"{work}/table", f"{work}/checkpoint")
    return multiset_diff(batch, streamed, schemas.CLEAN_COLUMNS[feed])
