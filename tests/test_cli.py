"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

from feedlake import jobs
from feedlake.__main__ import available_jobs, main
from tests.conftest import assert_same_rows, tables_dir


def test_every_public_job_is_runnable_from_the_command_line():
    names = set(available_jobs())
    assert {"category_counts_by_country", "batch_report", "stream_ingest_posts", "proxy_to_archive"} <= names
    assert "default_buckets" not in names


def test_writes_the_result(spark, scratch):
    tables = tables_dir("sf0.001")
    main(["users_joined_by_year", tables, "--out", f"{scratch}/out"])
    assert_same_rows(spark.read.parquet(f"{scratch}/out").collect(),
                     jobs.users_joined_by_year(spark, tables).collect())
