"""Every query whose answer a DuckDB statement can state exactly is compared with it,
on the small tables and on the tables full of nulls, repeats and dirt."""

from __future__ import annotations

import pytest

from feedlake import jobs
from feedlake.plans import cleaned_sql, posts_sql, quality_sql, report_sql, streams_sql
from tests.conftest import assert_same_rows, duck, tables_dir

CHECKED = {
    "archive_clean_posts": cleaned_sql.ARCHIVE_CLEAN_POSTS,
    "archive_clean_locations": cleaned_sql.ARCHIVE_CLEAN_LOCATIONS,
    "archive_clean_profiles": cleaned_sql.ARCHIVE_CLEAN_PROFILES,
    "category_counts_by_country": report_sql.CATEGORY_COUNTS_BY_COUNTRY,
    "category_counts_by_year": report_sql.CATEGORY_COUNTS_BY_YEAR,
    "poster_followers_by_country": report_sql.POSTER_FOLLOWERS_BY_COUNTRY,
    "max_followers_by_country": report_sql.MAX_FOLLOWERS_BY_COUNTRY,
    "category_counts_by_age_group": report_sql.CATEGORY_COUNTS_BY_AGE_GROUP,
    "median_followers_by_age_group": report_sql.MEDIAN_FOLLOWERS_BY_AGE_GROUP,
    "exact_median_followers_by_age_group": report_sql.EXACT_MEDIAN_FOLLOWERS_BY_AGE_GROUP,
    "users_joined_by_year": report_sql.USERS_JOINED_BY_YEAR,
    "median_followers_by_join_year": report_sql.MEDIAN_FOLLOWERS_BY_JOIN_YEAR,
    "median_followers_by_age_and_join_year": report_sql.MEDIAN_FOLLOWERS_BY_AGE_AND_JOIN_YEAR,
    "top_category_per_country": report_sql.TOP_CATEGORY_PER_COUNTRY,
    "top_category_per_year": report_sql.TOP_CATEGORY_PER_YEAR,
    "top_category_per_age_group": report_sql.TOP_CATEGORY_PER_AGE_GROUP,
    "top_poster_per_country": report_sql.TOP_POSTER_PER_COUNTRY,
    "posts_table_merge": posts_sql.POSTS_TABLE_MERGE,
    "enriched_posts": posts_sql.ENRICHED_POSTS,
    "tag_counts": posts_sql.TAG_COUNTS,
    "related_tags": posts_sql.RELATED_TAGS,
    "signup_cohort_retention": posts_sql.SIGNUP_COHORT_RETENTION,
    "top_posters_by_posts": posts_sql.TOP_POSTERS_BY_POSTS,
    "monthly_posts_by_category": posts_sql.MONTHLY_POSTS_BY_CATEGORY,
    "monthly_posts_by_country": posts_sql.MONTHLY_POSTS_BY_COUNTRY,
    "location_grid_counts": posts_sql.LOCATION_GRID_COUNTS,
    "active_posters_by_year": posts_sql.ACTIVE_POSTERS_BY_YEAR,
    "poster_activity_summary": posts_sql.POSTER_ACTIVITY_SUMMARY,
    "posts_before_join": posts_sql.POSTS_BEFORE_JOIN,
    "distinct_users_joined_by_year": posts_sql.DISTINCT_USERS_JOINED_BY_YEAR,
    "malformed_messages_quarantine": quality_sql.MALFORMED_MESSAGES_QUARANTINE,
    "unmatched_post_keys": quality_sql.UNMATCHED_POST_KEYS,
    "delivery_multiplicity": quality_sql.DELIVERY_MULTIPLICITY,
    "clean_null_profile": quality_sql.CLEAN_NULL_PROFILE,
    "sentinel_counts": quality_sql.SENTINEL_COUNTS,
    "follower_count_parse_failures": quality_sql.FOLLOWER_COUNT_PARSE_FAILURES,
    "invalid_coordinates": quality_sql.INVALID_COORDINATES,
    "archive_offset_gaps": quality_sql.ARCHIVE_OFFSET_GAPS,
    "archive_partition_stats": quality_sql.ARCHIVE_PARTITION_STATS,
    "category_spelling_variants": quality_sql.CATEGORY_SPELLING_VARIANTS,
    "poster_follower_spread": quality_sql.POSTER_FOLLOWER_SPREAD,
    "shard_load_by_stream": streams_sql.SHARD_LOAD_BY_STREAM,
    "hot_partition_keys": streams_sql.HOT_PARTITION_KEYS,
    "stream_retry_duplicates": streams_sql.STREAM_RETRY_DUPLICATES,
    "stream_late_records": streams_sql.STREAM_LATE_RECORDS,
    "stream_daily_volume": streams_sql.STREAM_DAILY_VOLUME,
    "category_share_trend": posts_sql.CATEGORY_SHARE_TREND,
    "unusable_share_by_hour": streams_sql.UNUSABLE_SHARE_BY_HOUR,
    "poster_country_reach_trend": posts_sql.POSTER_COUNTRY_REACH_TREND,
    "stream_archive_reconciliation": quality_sql.STREAM_ARCHIVE_RECONCILIATION,
    "poster_follower_trend": posts_sql.POSTER_FOLLOWER_TREND,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_duckdb_statement(spark, folder, name):
    tables = tables_dir(folder)
    got = getattr(jobs, name)(spark, tables).collect()
    expected = duck(tables).sql(CHECKED[name]).fetchall()
    assert_same_rows(got, expected)


ZONE_DEPENDENT = ["category_counts_by_year", "users_joined_by_year", "median_followers_by_join_year",
                  "monthly_posts_by_category", "active_posters_by_year", "distinct_users_joined_by_year",
                  "stream_daily_volume", "top_category_per_year"]


@pytest.mark.parametrize("name", ZONE_DEPENDENT)
def test_calendar_fields_are_utc_in_any_session_zone(spark, name):
    tables = tables_dir("sf0.01")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        got = getattr(jobs, name)(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(got, duck(tables).sql(CHECKED[name]).fetchall())
