"""The topic archive: JSON messages of the three feed topics, one per row.

Columns: topic, topic_partition, message_offset, value.  The feed of a message
is the suffix of its topic after the last dot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import cleaning
from feedlake.sources.files import topic_line_scan

MESSAGE_COLUMNS = ["topic", "topic_partition", "message_offset"]


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return spark.read.schema(schemas.TOPIC_ARCHIVE).parquet(path)


def feed_of(topic: str = "topic"):
    """The feed name of a topic column: the text after its last dot."""
    return F.substring_index(F.col(topic), ".", -1)


def feed_messages(archive: DataFrame, feed: str) -> DataFrame:
    """Messages of every partition of the topics ending in '.<feed>'."""
    return archive.where(F.col("topic").endswith("." + feed))


def clean_feed(archive: DataFrame, feed: str, keep: list[str] | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Parse and clean one feed's archived messages; one row per message,
    repeats kept.  ``keep`` carries message columns such as the offset;
    ``columns`` limits the cleaned columns (and the JSON fields parsed)."""
    return cleaning.clean_messages(feed_messages(archive, feed), feed, "value", keep, columns)


def raw_feed(archive: DataFrame, feed: str, keep: list[str] | None = None) -> DataFrame:
    """Parse one feed's archived messages into raw typed columns, uncleaned."""
    return cleaning.decode_messages(feed_messages(archive, feed), feed, "value", keep)


def clean_topic_folder(spark: SparkSession, root: str, topic: str, feed: str, columns: list[str] | None = None,
                       partitions: list[int] | None = None) -> DataFrame:
    """Clean one topic of a JSON-lines archive folder (one message per line,
    ``root/<topic>/partition=<n>/`` or ``root/topic=<topic>/partition=<n>/``)
    exactly as :func:`clean_feed` cleans an archived message."""
    return cleaning.clean_messages(topic_line_scan(spark, root, topic, partitions), feed, "value", columns=columns)
