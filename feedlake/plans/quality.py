"""Delivery and data-quality checks over the topic archive and cleaned feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import columns as C
from feedlake.operators.scan import previous_max


def malformed_messages(archive: DataFrame) -> DataFrame:
    """Archived messages that cannot be used, with the reason: 'unparsable'
    when the value is not one complete JSON object, else 'bad_key' when the
    key field (index for posts, ind otherwise) is missing, null or not a JSON
    integer.  Identical repeats stay separate rows."""
    key = F.when(F.col("topic").endswith(".pin"), C.json_long_field("value", "index")) \
        .otherwise(C.json_long_field("value", "ind"))
    reason = (F.when(~C.is_json_object("value"), F.lit("unparsable"))
              .when(key.isNull(), F.lit("bad_key")))
    return (archive.select("topic", "topic_partition", "message_offset", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unmatched_post_keys(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Keys present in some cleaned feeds but not all three.  One union and
    one grouped pass, with no outer joins."""
    def flags(df: DataFrame, i: int) -> DataFrame:
        return df.where(F.col("ind").isNotNull()).select(
            F.col("ind").cast("long").alias("ind"),
            *[F.lit(j == i).alias(f"_f{j}") for j in range(3)])
    tagged = flags(pin, 0).unionByName(flags(geo, 1)).unionByName(flags(user, 2))
    per_key = tagged.groupBy("ind").agg(
        F.bool_or("_f0").alias("in_posts"), F.bool_or("_f1").alias("in_locations"),
        F.bool_or("_f2").alias("in_profiles"))
    return (per_key.where(~(F.col("in_posts") & F.col("in_locations") & F.col("in_profiles")))
            .orderBy("ind"))


def delivery_multiplicity(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Per feed: how many keys were delivered once, twice, and so on."""
    def per_key(df: DataFrame, feed: str) -> DataFrame:
        return (df.where(F.col("ind").isNotNull())
                .groupBy(F.lit(feed).alias("feed"), F.col("ind").cast("long").alias("ind"))
                .agg(F.count(F.lit(1)).alias("copies")))
    keys = per_key(pin, "pin").unionByName(per_key(geo, "geo")).unionByName(per_key(user, "user"))
    return (keys.groupBy("feed", "copies").agg(F.count(F.lit(1)).alias("keys"))
            .orderBy("feed", "copies"))


def null_profile(df: DataFrame, feed: str) -> DataFrame:
    """(feed, column_name, rows, nulls) for every column of one table, in a
    single aggregation pass."""
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = stats.unpivot(["_rows"], df.columns, "column_name", "nulls")
    return stacked.select(F.lit(feed).alias("feed"), "column_name", F.col("_rows").alias("rows"),
                          F.col("nulls").cast("long").alias("nulls"))


def clean_null_profile(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Row and NULL counts per column of the three cleaned tables."""
    return (null_profile(pin, "pin").unionByName(null_profile(geo, "geo"))
            .unionByName(null_profile(user, "user")))


_PIN_TEXT = [f.name for f in schemas.RAW_PIN.fields if f.dataType.simpleString() == "string"]


def sentinel_counts(raw_pin: DataFrame) -> DataFrame:
    """Raw post cells equal to each placeholder value, per column.  One pass:
    a conditional count per (column, placeholder), then unpivoted."""
    pairs = [(c, s) for c in _PIN_TEXT for s in C.POST_SENTINELS]
    counts = raw_pin.agg(*[F.count_if(F.col(c) == F.lit(s)).alias(f"_{i}") for i, (c, s) in enumerate(pairs)])
    labels = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("sentinel"),
                                F.col(f"_{i}").cast("long").alias("cells"))
                       for i, (c, s) in enumerate(pairs)])
    return (counts.select(F.inline(labels)).where(F.col("cells") > 0)
            .orderBy("column_name", "sentinel"))


def follower_count_parse_failures(raw_pin: DataFrame) -> DataFrame:
    """Raw follower texts that cleaning turns into NULL or truncates (a
    fraction left after suffix expansion)."""
    raw = F.col("follower_count")
    expanded = C.expand_count_suffix(raw)
    fraction = F.regexp_extract(expanded, r"^ *([+-]?[0-9]+)([.][0-9]*)? *\z", 2)
    cleaned = C.lenient_int(expanded)
    flagged = (raw_pin.where(raw.isNotNull() & ~raw.isin(C.POST_SENTINELS))
               .select(raw.alias("raw_value"), cleaned.alias("cleaned_value"), (fraction != "").alias("_cut"))
               .where(F.col("cleaned_value").isNull() | F.col("_cut")))
    return (flagged.groupBy("raw_value")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("cleaned_value").alias("cleaned_value"))
            .orderBy("raw_value"))


def invalid_coordinates(geo: DataFrame) -> DataFrame:
    """Location rows whose coordinates are missing, out of range or (0, 0)."""
    lat, lon = F.col("coordinates").getItem(0), F.col("coordinates").getItem(1)
    problem = (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
               .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
               .when((lat == 0) & (lon == 0), F.lit("zero")))
    flagged = (geo.where(F.col("ind").isNotNull())
               .select("ind", lat.alias("latitude"), lon.alias("longitude"), problem.alias("problem"))
               .where(F.col("problem").isNotNull()))
    return (flagged.groupBy("ind", "latitude", "longitude", "problem")
            .agg(F.count(F.lit(1)).alias("messages"))
            .orderBy("ind", "latitude", "longitude"))


def archive_partition_stats(archive: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct offsets, repeats and range."""
    return (archive.groupBy("topic", "topic_partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("message_offset").alias("distinct_offsets"),
                 F.min("message_offset").alias("min_offset"),
                 F.max("message_offset").alias("max_offset"))
            .select("topic", "topic_partition", "messages", "distinct_offsets",
                    (F.col("messages") - F.col("distinct_offsets")).alias("repeated_rows"),
                    "min_offset", "max_offset")
            .orderBy("topic", "topic_partition"))


def archive_offset_gaps(archive: DataFrame) -> DataFrame:
    """Maximal runs of offsets missing inside each topic partition's range.

    Each offset learns the largest offset before it through a chunked ordered
    scan, so a partition holding most of the archive is still spread over
    many tasks.
    """
    offsets = archive.select("topic", "topic_partition", "message_offset").distinct()
    scanned = previous_max(offsets, ["topic", "topic_partition"], "message_offset", "message_offset", "_prev")
    gaps = scanned.where(F.col("message_offset") - F.col("_prev") > 1)
    return (gaps.select("topic", "topic_partition",
                        (F.col("_prev") + 1).alias("gap_start"),
                        (F.col("message_offset") - 1).alias("gap_end"),
                        (F.col("message_offset") - F.col("_prev") - 1).alias("missing"))
            .orderBy("topic", "topic_partition", "gap_start"))


def category_spelling_variants(pin: DataFrame) -> DataFrame:
    """Categories that differ only by case or surrounding spaces.

    Per spelling of a category whose lower-cased, trimmed form has more than
    one spelling: the normal form, the exact spelling, its posts (messages)
    and how many spellings share the normal form.  Counting is two small
    aggregations; the window runs over the aggregated spellings only.
    """
    from pyspark.sql import Window
    spellings = (pin.where(F.col("category").isNotNull())
                 .groupBy(F.lower(F.trim("category")).alias("normal_form"), "category")
                 .agg(F.count(F.lit(1)).alias("posts")))
    per_form = Window.partitionBy("normal_form")
    return (spellings.withColumn("spellings", F.count(F.lit(1)).over(per_form))
            .where(F.col("spellings") > 1)
            .orderBy("normal_form", F.col("posts").desc(), "category"))


def poster_follower_spread(pin: DataFrame) -> DataFrame:
    """How much a poster's follower count varies between delivered posts:
    messages, distinct counts, smallest and largest count, and their ratio
    (NULL when the smallest is 0).  Posters with no follower count are left
    out."""
    rows = pin.where(F.col("poster_name").isNotNull() & F.col("follower_count").isNotNull())
    stats = (rows.groupBy("poster_name")
             .agg(F.count(F.lit(1)).alias("messages"),
                  F.count_distinct("follower_count").alias("distinct_counts"),
                  F.min("follower_count").alias("min_followers"),
                  F.max("follower_count").alias("max_followers")))
    ratio = F.when(F.col("min_followers") != 0, F.col("max_followers") / F.col("min_followers"))
    return stats.withColumn("spread_ratio", ratio.cast("double")).orderBy("poster_name")


def _keyed_deliveries(feed: Column, text: Column, transport: str, *delivery: Column) -> list[Column]:
    """(feed, ind, transport, delivery id) of a message or record; ind is NULL
    when the payload has no usable key."""
    key = F.when(feed == "pin", C.json_long_field(text, schemas.KEY_FIELD["pin"])) \
        .otherwise(C.json_long_field(text, schemas.KEY_FIELD["geo"]))
    ids = [d.cast("string").alias(f"_id{i}") for i, d in enumerate(delivery)]
    return [feed.alias("feed"), key.alias("ind"), F.lit(transport).alias("transport"), *ids]


def _one_sided_keys(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Per (feed, ind) seen on only one side: distinct deliveries on each side
    and the side missing it.  Both inputs carry the columns of
    :func:`_keyed_deliveries`.  Copies are removed by one shuffle on the
    delivery id, and the count per key is partially aggregated before its
    shuffle, so a key delivered a third of all times is spread over its
    deliveries first.  Keyless rows are dropped after counting, in one
    condition with the counts, so the optimizer does not copy the key's JSON
    parse into a filter below the union."""
    left_n, right_n = f"{left_name}_deliveries", f"{right_name}_deliveries"
    per_key = (left.unionByName(right).distinct()
               .groupBy("feed", "ind")
               .agg(F.count_if(F.col("transport") == left_name).alias(left_n),
                    F.count_if(F.col("transport") == right_name).alias(right_n)))
    one_sided = F.when(F.col("ind").isNull(), F.lit(False)).otherwise((F.col(left_n) == 0) | (F.col(right_n) == 0))
    missing = F.when(F.col(right_n) == 0, F.lit(right_name)).otherwise(F.lit(left_name))
    return (per_key.where(one_sided)
            .select("feed", "ind", left_n, right_n, missing.alias("missing_from"))
            .orderBy("feed", "ind"))


def _archive_deliveries(archive: DataFrame) -> DataFrame:
    feeds = list(schemas.KEY_FIELD)
    archived = archive.where(reduce(lambda a, b: a | b, [F.col("topic").endswith("." + f) for f in feeds]))
    return archived.select(*_keyed_deliveries(F.substring_index(F.col("topic"), ".", -1), F.col("value"), "archive",
                                              F.col("topic"), F.col("topic_partition"), F.col("message_offset")))


def stream_archive_reconciliation(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Post keys that one transport delivered and the other did not.

    Per feed and key seen in the topic archive or the record streams but not
    in both: distinct deliveries in each (a delivery is one archived message,
    by topic, partition and offset, or one stream record, by stream, shard and
    sequence number; repeated copies count once) and the transport missing it.
    Messages and records without a usable key are left out; the quarantine
    jobs list them.  The feed filters are on the stored topic and stream
    columns, so they reach the scans.
    """
    feeds = list(schemas.KEY_FIELD)
    stream_feed = F.element_at(F.create_map(*[x for f in feeds for x in (F.lit(schemas.STREAMS[f]), F.lit(f))]),
                               F.col("stream"))
    streamed = records.where(F.col("stream").isin([schemas.STREAMS[f] for f in feeds]))
    from_streams = streamed.select(*_keyed_deliveries(stream_feed, C.payload_text("data"), "stream",
                                                      F.col("stream"), F.col("shardId"), F.col("sequenceNumber")))
    return _one_sided_keys(_archive_deliveries(archive), from_streams, "archive", "stream")


def proxy_archive_reconciliation(records: DataFrame, archive: DataFrame) -> DataFrame:
    """Post keys the REST proxy accepted that the topic archive lacks, and the
    reverse.

    ``records`` are the proxy's unwrapped records (topic, request_id,
    record_no, value), as :func:`feedlake.plans.proxy.proxy_records` gives
    them.  Per feed and key seen on only one side: distinct proxy records (by
    topic, request and position in the body), distinct archived messages and
    the side missing it.  Records and messages without a usable key are left
    out.
    """
    feeds = list(schemas.KEY_FIELD)
    accepted = records.where(reduce(lambda a, b: a | b, [F.col("topic").endswith("." + f) for f in feeds]))
    from_proxy = accepted.select(*_keyed_deliveries(F.substring_index(F.col("topic"), ".", -1), F.col("value"),
                                                    "proxy", F.col("topic"), F.col("request_id"),
                                                    F.col("record_no")))
    return _one_sided_keys(from_proxy, _archive_deliveries(archive), "proxy", "archive")
