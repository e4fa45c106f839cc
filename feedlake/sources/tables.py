"""Table locations: input tables in a folder, and job outputs under the
cluster's shared checkpoint folder.

Job outputs go below ``spark.checkpoint.dir`` (a folder every executor can
reach); nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def work_root(spark: SparkSession) -> str:
    """Root of feedlake's job outputs: ``<spark.checkpoint.dir>/feedlake``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/") + "/feedlake"


# Layout of a job's stored state, where it is not 1.  Raise a job's number when its
# new code can't go on from what the old code stored; it then starts afresh.
STATE_VERSIONS: dict[str, int] = {"stream_dedupe_ingest_posts": 3, "posts_table_merge": 2, "stream_posts_per_hour": 2,
                                  "stream_latest_post_state": 2}


def job_location(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable output folder of ``job`` for the given inputs, so that a rerun on the
    same input, also by a later release, finds its earlier table and checkpoint."""
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{job}/v{STATE_VERSIONS.get(job, 1)}_{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """A path as the file system names it (scheme and authority filled in)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return str(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p)).rstrip("/")


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder) on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table; a rerun with mode 'overwrite' replaces it."""
    df.write.mode(mode).parquet(path)
