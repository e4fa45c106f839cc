"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<name>.parquet``) and returns its result as a DataFrame.

Jobs that keep a table (cleaned feeds, merged state, stream sinks) write it
below ``spark.checkpoint.dir`` in a folder derived from the job name and its
input, and return the table as written; running them again on the same input
replaces or continues that table instead of adding to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.plans import (batch, incremental, posts, producer, proxy, quality, report, resync, serving,
                            streams)
from feedlake.sources import archive
from feedlake.streaming import ingest, source, stateful
from feedlake.sources.tables import job_location, read_table, table_path, write_table


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.read_topic_archive(spark, table_path(tables_dir, "topic_archive"))


def _feeds(spark: SparkSession, tables_dir: str, *feeds: str, **columns: list[str]) -> list[DataFrame]:
    """Cleaned feeds of the archive; ``pin=[...]`` etc. name the cleaned
    columns a job needs, so only their JSON fields are parsed."""
    arch = _archive(spark, tables_dir)
    return [archive.clean_feed(arch, f, columns=columns.get(f)) for f in feeds]


# Cleaned columns each family of reports reads.
_CATEGORY = ["ind", "category"]
_FOLLOWERS = ["ind", "follower_count"]
_POSTERS = ["ind", "poster_name", "follower_count"]
_COUNTRY = ["ind", "country"]
_POSTED = ["ind", "timestamp"]


# --- cleaned archive tables --------------------------------------------------

def _clean_table(spark: SparkSession, tables_dir: str, feed: str, job: str) -> DataFrame:
    path = job_location(spark, job, tables_dir)
    write_table(archive.clean_feed(_archive(spark, tables_dir), feed), path)
    return spark.read.parquet(path)


def archive_clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every archived post message and (re)write the cleaned post table."""
    return _clean_table(spark, tables_dir, "pin", "archive_clean_posts")


def archive_clean_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every archived location message and (re)write the location table."""
    return _clean_table(spark, tables_dir, "geo", "archive_clean_locations")


def archive_clean_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every archived profile message and (re)write the profile table."""
    return _clean_table(spark, tables_dir, "user", "archive_clean_profiles")


# --- the popularity report ---------------------------------------------------

def category_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of each category in each country (post x location join, copies multiply)."""
    return report.category_counts_by_country(*_feeds(spark, tables_dir, "pin", "geo", pin=_CATEGORY, geo=_COUNTRY))


def category_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of each category per UTC posting year, 2018-01-01 to 2022-12-31 00:00:00."""
    return report.category_counts_by_year(*_feeds(spark, tables_dir, "pin", "geo", pin=_CATEGORY, geo=_POSTED))


def poster_followers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each poster's largest follower count in each country where they posted."""
    return report.poster_followers_by_country(*_feeds(spark, tables_dir, "pin", "geo", pin=_POSTERS, geo=_COUNTRY))


def max_followers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest poster follower count seen in each country."""
    return report.max_followers_by_country(*_feeds(spark, tables_dir, "pin", "geo", pin=_POSTERS, geo=_COUNTRY))


def category_counts_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of each category per author age group (post x profile join)."""
    feeds = _feeds(spark, tables_dir, "pin", "user", pin=_CATEGORY, user=["ind", "age"])
    return report.category_counts_by_age_group(*feeds)


def median_followers_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower median follower count of joined posts per author age group."""
    feeds = _feeds(spark, tables_dir, "pin", "user", pin=_FOLLOWERS, user=["ind", "age"])
    return report.median_followers_by_age_group(*feeds)


def exact_median_followers_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median follower count per author age group."""
    feeds = _feeds(spark, tables_dir, "pin", "user", pin=_FOLLOWERS, user=["ind", "age"])
    return report.exact_median_followers_by_age_group(*feeds)


def users_joined_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows per UTC sign-up year, 2015-01-01 to 2020-12-31 00:00:00."""
    return report.users_joined_by_year(*_feeds(spark, tables_dir, "user", user=["date_joined"]))


def median_followers_by_join_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower median follower count of joined posts per author sign-up year."""
    feeds = _feeds(spark, tables_dir, "pin", "user", pin=_FOLLOWERS, user=["ind", "date_joined"])
    return report.median_followers_by_join_year(*feeds)


def median_followers_by_age_and_join_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower median follower count per author age group and sign-up year."""
    feeds = _feeds(spark, tables_dir, "pin", "user", pin=_FOLLOWERS, user=["ind", "age", "date_joined"])
    return report.median_followers_by_age_and_join_year(*feeds)


def top_category_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent category in each country."""
    return report.top_category_per_country(*_feeds(spark, tables_dir, "pin", "geo", pin=_CATEGORY, geo=_COUNTRY))


def top_category_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent category in each posting year."""
    return report.top_category_per_year(*_feeds(spark, tables_dir, "pin", "geo", pin=_CATEGORY, geo=_POSTED))


def top_category_per_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent category in each author age group."""
    feeds = _feeds(spark, tables_dir, "pin", "user", pin=_CATEGORY, user=["ind", "age"])
    return report.top_category_per_age_group(*feeds)


def top_poster_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The poster with the most followers in each country."""
    return report.top_poster_per_country(*_feeds(spark, tables_dir, "pin", "geo", pin=_POSTERS, geo=_COUNTRY))


# --- one row per post ----------------------------------------------------------

def _with_offsets(spark: SparkSession, tables_dir: str, feed: str, columns: list[str] | None = None) -> DataFrame:
    return archive.clean_feed(_archive(spark, tables_dir), feed, keep=posts.MESSAGE_COLUMNS, columns=columns)


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.enriched_posts(*[_with_offsets(spark, tables_dir, f, posts.ENRICHED_SOURCES[f])
                                  for f in ("pin", "geo", "user")])


def _merged(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The merged post table's ``columns`` (latest delivery per key)."""
    cleaned = _with_offsets(spark, tables_dir, "pin", ["ind", *columns])
    return posts.latest_deliveries(cleaned, columns)


def posts_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of posts, one row per key from its latest archived delivery, and
    return it.  It follows from the archive alone, so a run on the same messages, also one
    after a failure, gives the same table."""
    path = job_location(spark, "posts_table_merge", tables_dir)
    latest = _merged(spark, tables_dir, [c for c in schemas.CLEAN_PIN_COLUMNS if c != "ind"])
    write_table(latest.withColumn("ind", F.col("ind").cast("int")), path)
    return spark.read.parquet(path)


def enriched_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per post from its latest post, location and profile deliveries."""
    return _enriched(spark, tables_dir)


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per tag of the merged post table."""
    return posts.tag_counts(_merged(spark, tables_dir, ["tag_list"]))


def related_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each tag, the ten tags that most often appear on the same posts."""
    return posts.related_tags(_merged(spark, tables_dir, ["tag_list"]))


def top_posters_by_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred posters with the most posts in the merged post table."""
    return posts.top_posters_by_posts(_merged(spark, tables_dir, ["poster_name"]))


def monthly_posts_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per UTC posting month and category."""
    return posts.monthly_posts_by_category(_enriched(spark, tables_dir))


def monthly_posts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per UTC posting month and country."""
    return posts.monthly_posts_by_country(_enriched(spark, tables_dir))


def location_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per one-degree latitude and longitude cell."""
    return posts.location_grid_counts(_enriched(spark, tables_dir))


def follower_percentiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate follower quartiles and 90th percentile per country."""
    return posts.follower_percentiles_by_country(_enriched(spark, tables_dir))


def approx_distinct_posters_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct posters per country."""
    return posts.approx_distinct_posters_by_country(_enriched(spark, tables_dir))


def active_posters_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posters and posts per UTC posting year."""
    return posts.active_posters_by_year(_enriched(spark, tables_dir))


def poster_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poster: posts, countries, first and last post, largest follower count."""
    return posts.poster_activity_summary(_enriched(spark, tables_dir))


def posts_before_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts dated before their author's sign-up."""
    return posts.posts_before_join(_enriched(spark, tables_dir))


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each sign-up year's people who post in that and each later year."""
    return posts.signup_cohort_retention(_enriched(spark, tables_dir))


def serving_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(Re)write the serving table: the current wide row of each post from the archive
    and the streams together."""
    path = job_location(spark, "serving_posts", tables_dir)
    write_table(serving.serving_posts(_archive(spark, tables_dir), _records(spark, tables_dir)), path)
    return spark.read.parquet(path)


def distinct_users_joined_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct people (name and sign-up time) per UTC sign-up year."""
    return posts.distinct_users_joined_by_year(*_feeds(spark, tables_dir, "user", user=["user_name", "date_joined"]))


# --- delivery and data quality ---------------------------------------------------

def malformed_messages_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of unusable archived messages and return it."""
    path = job_location(spark, "malformed_messages_quarantine", tables_dir)
    write_table(quality.malformed_messages(_archive(spark, tables_dir)), path)
    return spark.read.parquet(path)


def unmatched_post_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post keys present in some archived feeds but not all three."""
    feeds = _feeds(spark, tables_dir, "pin", "geo", "user", pin=["ind"], geo=["ind"], user=["ind"])
    return quality.unmatched_post_keys(*feeds)


def delivery_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, how many keys were delivered once, twice, and so on."""
    feeds = _feeds(spark, tables_dir, "pin", "geo", "user", pin=["ind"], geo=["ind"], user=["ind"])
    return quality.delivery_multiplicity(*feeds)


def clean_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULL cells per column of the three cleaned tables."""
    return quality.clean_null_profile(*_feeds(spark, tables_dir, "pin", "geo", "user"))


def sentinel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw post cells holding each placeholder value."""
    return quality.sentinel_counts(archive.raw_feed(_archive(spark, tables_dir), "pin"))


def follower_count_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw follower texts that cleaning turns into NULL or truncates."""
    return quality.follower_count_parse_failures(archive.raw_feed(_archive(spark, tables_dir), "pin"))


def invalid_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location rows with missing, out-of-range or zero coordinates."""
    return quality.invalid_coordinates(*_feeds(spark, tables_dir, "geo", geo=["ind", "coordinates"]))


def archive_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges inside each archived topic partition."""
    return quality.archive_offset_gaps(_archive(spark, tables_dir))


def archive_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, distinct offsets, repeats and offset range per topic partition."""
    return quality.archive_partition_stats(_archive(spark, tables_dir))


# --- stream record analytics -------------------------------------------------------

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.STREAM_RECORD).parquet(table_path(tables_dir, "stream_records"))


def shard_load_by_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, payload bytes and arrival span per stream shard."""
    return streams.shard_load_by_stream(_records(spark, tables_dir))


def hot_partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten partition keys of each stream with their share."""
    return streams.hot_partition_keys(_records(spark, tables_dir))


def stream_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical payloads put more than once under one key."""
    return streams.stream_retry_duplicates(_records(spark, tables_dir))


def stream_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that arrived before a record put earlier in their shard."""
    return streams.stream_late_records(_records(spark, tables_dir))


def stream_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, bytes and distinct partition keys per stream and UTC day."""
    return streams.stream_daily_volume(_records(spark, tables_dir))


# --- producer side -----------------------------------------------------------------

def _sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"pin": read_table(spark, tables_dir, "post_source"),
            "geo": read_table(spark, tables_dir, "location_source"),
            "user": read_table(spark, tables_dir, "profile_source")}


SAMPLE_SEED = 42


def aligned_sample(spark: SparkSession, tables_dir: str, draws: int | None = None,
                   seed: int = SAMPLE_SEED) -> DataFrame:
    """Aligned draws with replacement; by default as many draws as the post
    table has rows (a bootstrap sample of the whole table)."""
    s = _sources(spark, tables_dir)
    n = s["pin"].count() if draws is None else draws
    return producer.aligned_sample(spark, s["pin"], s["geo"], s["user"], n, seed)


def sampled_feed_messages(spark: SparkSession, tables_dir: str, draws: int | None = None,
                          seed: int = SAMPLE_SEED) -> DataFrame:
    """Draw aligned rows (by default as many as the post table has), write one
    JSON-lines folder per topic, return the messages."""
    s = _sources(spark, tables_dir)
    n = s["pin"].count() if draws is None else draws
    path = job_location(spark, "sampled_feed_messages", tables_dir, str(n), str(seed))
    producer.write_feed_messages(producer.sampled_feed_messages(spark, s, n, seed), path)
    return spark.read.schema("draw bigint, ind bigint, value string, topic string").json(path) \
        .select("draw", "topic", "ind", "value")


def offset_row_lookup(spark: SparkSession, tables_dir: str, offset: int = 0, count: int = 1) -> DataFrame:
    """Post source rows at a position in key order (default: the first)."""
    return producer.offset_row_lookup(read_table(spark, tables_dir, "post_source"), offset, count)


def topic_envelope_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row as a topic request body with one record."""
    return producer.topic_envelope_encode(_sources(spark, tables_dir))


def stream_put_records_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row as a stream put request with base64 data."""
    return producer.stream_put_records_encode(_sources(spark, tables_dir))


def stream_request_encode(spark: SparkSession, tables_dir: str, partition_key: str = "test") -> DataFrame:
    """Every source row as a stream request with the row inline."""
    return producer.stream_request_encode(_sources(spark, tables_dir), partition_key)


def source_resync_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write, as JSON lines per topic, a message for every source row that the archive
    lacks or last received with other values, and return them."""
    path = job_location(spark, "source_resync_messages", tables_dir)
    messages = resync.source_resync_messages(_sources(spark, tables_dir), _archive(spark, tables_dir))
    producer.write_feed_messages(messages, path)
    return spark.read.schema("ind bigint, reason string, value string, topic string").json(path) \
        .select("topic", "ind", "reason", "value")


def stream_put_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put requests grouped into multi-record requests per stream."""
    return producer.stream_put_batches(_sources(spark, tables_dir))


# --- REST proxy ------------------------------------------------------------------

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "proxy_requests")


def proxy_decode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw post rows unwrapped from the post topic's request bodies."""
    return proxy.proxy_decode_posts(_requests(spark, tables_dir))


def proxy_to_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the accepted records under this input's archive folder (a rerun
    replaces it) and return them."""
    root = job_location(spark, "proxy_to_archive", tables_dir)
    return proxy.proxy_to_archive(_requests(spark, tables_dir), root, mode="overwrite")


def proxy_request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, records, unreadable and empty bodies per topic and content type."""
    return proxy.proxy_request_summary(_requests(spark, tables_dir))


# --- streaming ---------------------------------------------------------------------

#: Bytes of record files that a micro-batch takes, so that a backlog is worked off in
#: batches of bounded size.  Session setting ``feedlake.stream.batchBytes`` overrides it.
BATCH_BYTES = 8 << 30


def _record_stream(spark: SparkSession, tables_dir: str, most_bytes: int = BATCH_BYTES) -> DataFrame:
    limit = min(most_bytes, int(spark.conf.get("feedlake.stream.batchBytes", str(BATCH_BYTES))))
    return source.record_stream(spark, table_path(tables_dir, "stream_records"), max_bytes_per_trigger=limit)


def _table_name(job: str, location: str) -> str:
    return f"feedlake_{job}_{location.rstrip('/').rsplit('/', 1)[-1]}"


def _ingest(spark: SparkSession, tables_dir: str, feed: str, job: str) -> DataFrame:
    loc = job_location(spark, job, tables_dir)
    df = ingest.decode_feed(_record_stream(spark, tables_dir), feed)
    return ingest.run_to_table(df, _table_name(job, loc), f"{loc}/table", f"{loc}/checkpoint")


def stream_ingest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the post records into the checkpointed cleaned post table."""
    return _ingest(spark, tables_dir, "pin", "stream_ingest_posts")


def stream_ingest_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the location records into the checkpointed cleaned table."""
    return _ingest(spark, tables_dir, "geo", "stream_ingest_locations")


def stream_ingest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the profile records into the checkpointed cleaned table."""
    return _ingest(spark, tables_dir, "user", "stream_ingest_profiles")


def stream_ingest_all_feeds(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Stream all three feeds into their cleaned tables and unusable records into the
    quarantine table; returns the rows of all four."""
    loc = job_location(spark, "stream_ingest_all_feeds", tables_dir, fmt)
    queries = ingest.ingest_all_feeds(_record_stream(spark, tables_dir), _table_name("stream_ingest_all_feeds", loc),
                                      loc, fmt)
    for query in queries.values():
        query.awaitTermination()
    return ingest.all_feed_rows(spark, loc, fmt)


def stream_replay_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the cleaned post table from the start of its stream into a new
    table with a new checkpoint."""
    loc = job_location(spark, "stream_replay_posts", tables_dir, uuid.uuid4().hex)
    df = ingest.decode_feed(_record_stream(spark, tables_dir), "pin")
    return ingest.replay_to_new_table(df, _table_name("stream_replay_posts", loc), f"{loc}/table",
                                      f"{loc}/checkpoint")


def stream_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream unusable records of every stream into the quarantine table."""
    loc = job_location(spark, "stream_decode_quarantine", tables_dir)
    df = ingest.quarantine_records(_record_stream(spark, tables_dir))
    return ingest.run_to_table(df, _table_name("stream_decode_quarantine", loc), f"{loc}/table",
                               f"{loc}/checkpoint")


def stream_dedupe_ingest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream post records without producer retries into a checkpointed table."""
    loc = job_location(spark, "stream_dedupe_ingest_posts", tables_dir)
    # Payloads of a micro-batch pass through Python.
    df = stateful.dedupe_ingest_posts(_record_stream(spark, tables_dir, most_bytes=1 << 30))
    return ingest.run_to_table(df, _table_name("stream_dedupe_ingest_posts", loc), f"{loc}/table",
                               f"{loc}/checkpoint")


def _run_batches(df: DataFrame, loc: str, store, mode: str) -> None:
    """Hand everything available to ``store``, micro-batch by micro-batch."""
    (df.writeStream.outputMode(mode).option("checkpointLocation", f"{loc}/checkpoint")
     .foreachBatch(store).trigger(availableNow=True).start().awaitTermination())


def stream_posts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming post record counts per arrival hour and category, current after each
    micro-batch."""
    loc = job_location(spark, "stream_posts_per_hour", tables_dir)
    counts = stateful.posts_per_hour(_record_stream(spark, tables_dir))
    _run_batches(counts, loc, stateful.store_changes(f"{loc}/table"), "update")
    return stateful.current_hourly_counts(spark, f"{loc}/table")


def stream_latest_post_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each micro-batch of post records into the table of the latest row per key."""
    loc = job_location(spark, "stream_latest_post_state", tables_dir)
    posts_ = ingest.decode_feed(_record_stream(spark, tables_dir), "pin", keep=stateful.RECORD_ID)
    _run_batches(posts_, loc, stateful.store_latest_posts(f"{loc}/table"), "append")
    return stateful.latest_posts(spark, f"{loc}/table")


# --- scheduled batch ----------------------------------------------------------------

def archive_incremental_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one incremental load of new post messages and return the table."""
    root = job_location(spark, "archive_incremental_posts", tables_dir)
    incremental.load_new_messages(spark, _archive(spark, tables_dir), root)
    return incremental.read_loaded(spark, root)


def batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full daily recompute: clean the archive and rewrite all nine reports."""
    root = job_location(spark, "batch_report", tables_dir)
    return batch.batch_report(spark, _archive(spark, tables_dir), root)


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category spellings that differ only by case or surrounding spaces."""
    return quality.category_spelling_variants(*_feeds(spark, tables_dir, "pin", pin=["category"]))


def poster_follower_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variation of each poster's follower count between delivered posts."""
    return quality.poster_follower_spread(*_feeds(spark, tables_dir, "pin", pin=["poster_name", "follower_count"]))


def category_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each category's share of a country's posts."""
    return posts.category_share_trend(_enriched(spark, tables_dir))


def unusable_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly share of unusable records per stream."""
    return streams.unusable_share_by_hour(_records(spark, tables_dir))


def poster_country_reach_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries each poster reaches per month, and how many are new."""
    return posts.poster_country_reach_trend(_enriched(spark, tables_dir))


def stream_archive_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post keys delivered through only one of the topic archive and the record streams."""
    return quality.stream_archive_reconciliation(_archive(spark, tables_dir), _records(spark, tables_dir))


def proxy_archive_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post keys accepted by the proxy but missing from the topic archive, and the reverse."""
    return quality.proxy_archive_reconciliation(proxy.proxy_records(_requests(spark, tables_dir)),
                                                _archive(spark, tables_dir))


def poster_follower_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each poster's smallest and largest follower count per posting month."""
    return posts.poster_follower_trend(_enriched(spark, tables_dir))
