"""Stateless stream ingest: decode each record's payload, clean it exactly as
the batch job cleans archived messages, and append it to a named table.

Each sink has its own checkpoint, so a stopped ingest resumes where it left
off: the file sink's commit log and the source offsets make every record land
exactly once, however the stream is cut into micro-batches.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import columns as C
from feedlake.operators import cleaning
from feedlake.plans.streams import decode_problem
from feedlake.sources.tables import path_exists, qualified


def feed_records(records: DataFrame, feed: str) -> DataFrame:
    """Records of one feed's stream."""
    return records.where(F.col("stream") == schemas.STREAMS[feed])


def decode_feed(records: DataFrame, feed: str, keep: list[str] | None = None) -> DataFrame:
    """Clean the payloads of one feed's records; metadata is dropped unless
    listed in ``keep``.  One output row per input row."""
    return cleaning.clean_messages(feed_records(records, feed), feed, C.payload_text("data"), keep)


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records whose payload is unusable, with the reason."""
    return (records.select("stream", "shardId", "sequenceNumber", "partitionKey",
                           decode_problem().alias("reason"))
            .where(F.col("reason").isNotNull()))


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def ensure_table(spark: SparkSession, name: str, schema, path: str, fmt: str = "parquet") -> None:
    """Register a table ``name`` of format ``fmt`` stored at ``path`` (kept if present).

    A name already bound to another location is refused rather than silently
    appended to.
    """
    where = table_location(spark, name)
    if where is not None:
        if qualified(spark, where) != qualified(spark, path):
            raise ValueError(f"table {name} already stores its rows at {where}, not {path}")
        return
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt} LOCATION '{path}'")


def append_to_table(df: DataFrame, name: str, path: str, checkpoint: str,
                    available_now: bool = True, query_name: str | None = None, fmt: str = "parquet"):
    """Start appending a streaming DataFrame to the table ``name`` at ``path``, stored
    in any format that Spark can stream to.

    With ``available_now`` the query processes everything available and
    stops; otherwise it keeps running with the default trigger.
    """
    ensure_table(df.sparkSession, name, df.schema, path, fmt)
    writer = (df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
              .queryName(query_name or name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.toTable(name)


def run_to_table(df: DataFrame, name: str, path: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Append everything available, wait for it, and return the table."""
    query = append_to_table(df, name, path, checkpoint, fmt=fmt)
    query.awaitTermination()
    return df.sparkSession.read.format(fmt).load(path)


class ReplayRefused(RuntimeError):
    """A replay may only write a new table with a new checkpoint."""


def replay_to_new_table(df: DataFrame, name: str, path: str, checkpoint: str) -> DataFrame:
    """Rebuild a table from the start of its stream into a new table.

    The first start claims the checkpoint for this table.  Restarting a
    replay that was stopped resumes it, so every source row lands once.  A
    replay into a table that already has rows, or with a checkpoint that
    another query used, is refused and writes nothing: a new checkpoint on a
    used sink would skip rows, and a foreign checkpoint would resume instead of
    replaying.
    """
    spark = df.sparkSession
    owner = f"{checkpoint}/_replay_target"
    owned = (path_exists(spark, owner)
             and spark.read.schema("table string").json(owner).where(F.col("table") == path).count() > 0)
    if not owned:
        if path_exists(spark, f"{checkpoint}/offsets") or path_exists(spark, f"{checkpoint}/metadata"):
            raise ReplayRefused(f"checkpoint {checkpoint} was used by another query")
        if path_exists(spark, path) and spark.read.parquet(path).limit(1).count() > 0:
            raise ReplayRefused(f"table at {path} already has rows")
        spark.range(1).select(F.lit(path).alias("table")).write.mode("overwrite").json(owner)
    return run_to_table(df, name, path, checkpoint)


#: Table of each feed; 'quarantine' holds the unusable records of all feeds.
FEED_TABLES = {"posts": "pin", "locations": "geo", "profiles": "user"}


def ingest_all_feeds(records: DataFrame, name: str, root: str, fmt: str = "parquet",
                     available_now: bool = True) -> dict:
    """Start one query for each feed's cleaned table and one for the quarantine table,
    all at once; gives the queries by table.

    Tables are named ``<name>_<table>`` and stored, each with its own checkpoint, below
    ``root/<table>``, so that one can be replayed or moved without the others."""
    tables = {table: decode_feed(records, feed) for table, feed in FEED_TABLES.items()}
    tables["quarantine"] = quarantine_records(records)
    return {table: append_to_table(df, f"{name}_{table}", f"{root}/{table}/data", f"{root}/{table}/checkpoint",
                                   available_now, fmt=fmt)
            for table, df in tables.items()}


def all_feed_rows(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The rows of all tables of :func:`ingest_all_feeds` in one list, with ``table_name``;
    columns that a table lacks are NULL."""
    lists = [spark.read.format(fmt).load(f"{root}/{table}/data").select(F.lit(table).alias("table_name"), "*")
             for table in [*FEED_TABLES, "quarantine"]]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), lists)
