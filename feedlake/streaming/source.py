"""Record-stream sources.

A connector for a record-stream service delivers rows with the columns of
:data:`feedlake.schemas.STREAM_RECORD`.  Where no connector is installed, the
same records stored as Parquet or JSON files are read with Spark's file
source, which processes existing files first and new files as they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.sources.tables import is_file

FILE_FORMATS = ("parquet", "json", "orc")


def record_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
                  **options: str) -> DataFrame:
    """A streaming DataFrame of stream records, read from the earliest record.

    Without a limit a file source takes a whole backlog as one micro-batch; with a
    number of files, or of their bytes, it is worked off in several (a file is never
    divided).  Connectors have limits of their own, given as ``options``.

    ``path`` may be a folder of files or a single file.  A ``kafka`` source is
    mapped with :func:`broker_records`; other formats (a record-stream
    connector) get ``options`` passed through and their columns are cast to
    the record schema.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        return broker_records(reader.load())
    if fmt in FILE_FORMATS:
        reader = reader.schema(schemas.STREAM_RECORD)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        elif max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        if path is not None and is_file(spark, path):
            # A file source reads folders: read the file's folder, keeping only that file.
            folder, name = path.rstrip("/").rsplit("/", 1)
            reader = reader.option("pathGlobFilter", name)
            path = folder
        df = reader.load(path)
    else:
        df = reader.load() if path is None else reader.load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STREAM_RECORD.fields])


def broker_records(df: DataFrame) -> DataFrame:
    """Stream records from a message-broker source (columns key, value, topic,
    partition, offset, timestamp): the key is the partition key, the value the
    payload, the topic the stream, the partition the shard, the offset the
    sequence number and the broker timestamp the arrival time."""
    return df.select(
        F.col("key").cast("string").alias("partitionKey"),
        F.col("value").cast("binary").alias("data"),
        F.col("topic").alias("stream"),
        F.format_string("partition-%06d", F.col("partition")).alias("shardId"),
        F.col("offset").cast("string").alias("sequenceNumber"),
        F.col("timestamp").cast("timestamp").alias("approximateArrivalTimestamp"))


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of text lines (column ``value``) from a folder."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
