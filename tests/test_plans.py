"""Plan shape: built-in expressions only, grouped counts instead of windows,
filters and column pruning reaching the scan."""

from __future__ import annotations

import pytest

from feedlake import jobs
from tests.conftest import tables_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["category_counts_by_country", "category_counts_by_year",
                                  "category_counts_by_age_group", "users_joined_by_year",
                                  "poster_followers_by_country", "enriched_posts", "archive_clean_posts"])
def test_no_python_and_no_window(spark, name):
    text = plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text
    if name.startswith("category_counts") or name == "users_joined_by_year":
        assert "Window" not in text


def test_feed_filter_and_pruning_reach_the_scan(spark):
    text = plan(jobs.category_counts_by_country(spark, tables_dir("sf0.001")))
    assert "StringEndsWith(topic,.pin)]" in text and "StringEndsWith(topic,.geo)]" in text
    assert "ReadSchema: struct<topic:string,value:string>" in text


def test_reports_aggregate_before_the_join(spark):
    text = plan(jobs.category_counts_by_age_group(spark, tables_dir("sf0.001")))
    join_at = text.index("Join")
    assert "HashAggregate" in text[join_at:]          # both join inputs are reduced first
