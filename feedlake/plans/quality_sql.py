"""DuckDB statements of the delivery and data-quality checks, used by the
tests as a second engine's answer."""

from feedlake.plans.cleaned_sql import ALL_FEEDS_CTE, RAW_PIN_CTE

_OBJECT = "(json_valid(value) AND json_type(value) = 'OBJECT')"

MALFORMED_MESSAGES_QUARANTINE = f"""
WITH m AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS v0 FROM topic_archive),
k AS (SELECT *, CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v FROM m),
c AS (SELECT topic, topic_partition, message_offset, value,
             CASE WHEN v IS NULL THEN 'unparsable'
                  WHEN coalesce(json_type(v, kp), '') NOT IN ('BIGINT', 'UBIGINT')
                       OR TRY_CAST(json_extract(v, kp) AS BIGINT) IS NULL THEN 'bad_key' END AS reason
      FROM (SELECT *, CASE WHEN ends_with(topic, '.pin') THEN '$.index' ELSE '$.ind' END AS kp FROM k))
SELECT * FROM c WHERE reason IS NOT NULL ORDER BY topic, topic_partition, message_offset
"""

UNMATCHED_POST_KEYS = ALL_FEEDS_CTE + """
, keys AS (SELECT CAST(ind AS BIGINT) AS ind, 0 AS f FROM pin WHERE ind IS NOT NULL
           UNION ALL SELECT ind, 1 FROM geo WHERE ind IS NOT NULL
           UNION ALL SELECT ind, 2 FROM usr WHERE ind IS NOT NULL),
per AS (SELECT ind, bool_or(f = 0) AS in_posts, bool_or(f = 1) AS in_locations, bool_or(f = 2) AS in_profiles
        FROM keys GROUP BY ind)
SELECT * FROM per WHERE NOT (in_posts AND in_locations AND in_profiles) ORDER BY ind
"""

DELIVERY_MULTIPLICITY = ALL_FEEDS_CTE + """
, per AS (SELECT 'pin' AS feed, CAST(ind AS BIGINT) AS ind, count(*) AS copies FROM pin WHERE ind IS NOT NULL GROUP BY 2
          UNION ALL SELECT 'geo', ind, count(*) FROM geo WHERE ind IS NOT NULL GROUP BY 2
          UNION ALL SELECT 'user', ind, count(*) FROM usr WHERE ind IS NOT NULL GROUP BY 2)
SELECT feed, CAST(copies AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS keys FROM per GROUP BY 1, 2 ORDER BY 1, 2
"""

_PIN_COLS = ["ind", "unique_id", "title", "description", "follower_count", "poster_name", "tag_list",
             "is_image_or_video", "image_src", "save_location", "category"]


def _profile(feed: str, table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM {table}" for c in cols)


CLEAN_NULL_PROFILE = (ALL_FEEDS_CTE + ", gc AS (SELECT ind, country, CASE WHEN 1 = 1 THEN [latitude, longitude] END "
                      "AS coordinates, timestamp FROM geo) "
                      + _profile("pin", "pin", _PIN_COLS) + " UNION ALL "
                      + _profile("geo", "gc", ["ind", "country", "coordinates", "timestamp"]) + " UNION ALL "
                      + _profile("user", "usr", ["ind", "user_name", "age", "date_joined"]))

_SENTINELS = ["' '", "'No description available Story format'", "'Untitled'", "'User Info Error'",
              "'Image src error.'", "'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'", "'No Title Data Available'",
              "'multi-video(story page format)'"]
_TEXT_COLS = ["unique_id", "title", "description", "poster_name", "follower_count", "tag_list",
              "is_image_or_video", "image_src", "save_location", "category"]

SENTINEL_COUNTS = ("WITH " + RAW_PIN_CTE + ", cells AS ("
                   + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS cell FROM raw_pin" for c in _TEXT_COLS)
                   + ") SELECT column_name, cell AS sentinel, CAST(count(*) AS BIGINT) AS cells FROM cells "
                   "WHERE cell IN (" + ", ".join(_SENTINELS) + ") GROUP BY 1, 2 ORDER BY 1, 2")

FOLLOWER_COUNT_PARSE_FAILURES = ("WITH " + RAW_PIN_CTE + """
, e AS (SELECT follower_count AS raw_value,
               replace(replace(follower_count, 'M', '000000'), 'k', '000') AS x FROM raw_pin
        WHERE follower_count IS NOT NULL AND follower_count NOT IN (""" + ", ".join(_SENTINELS) + """)),
c AS (SELECT raw_value,
             CASE WHEN regexp_extract(x, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) <> ''
                  THEN TRY_CAST(regexp_extract(x, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER) END AS cleaned_value,
             regexp_extract(x, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 2) <> '' AS cut FROM e)
SELECT raw_value, CAST(count(*) AS BIGINT) AS messages, max(cleaned_value) AS cleaned_value
FROM c WHERE cleaned_value IS NULL OR cut GROUP BY 1 ORDER BY 1
""")

INVALID_COORDINATES = ALL_FEEDS_CTE + """
, c AS (SELECT ind, latitude, longitude,
               CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
                    WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range'
                    WHEN latitude = 0 AND longitude = 0 THEN 'zero' END AS problem
        FROM geo WHERE ind IS NOT NULL)
SELECT ind, latitude, longitude, problem, CAST(count(*) AS BIGINT) AS messages
FROM c WHERE problem IS NOT NULL GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3
"""

ARCHIVE_OFFSET_GAPS = """
WITH d AS (SELECT DISTINCT topic, topic_partition, message_offset FROM topic_archive),
l AS (SELECT *, lag(message_offset) OVER (PARTITION BY topic, topic_partition ORDER BY message_offset) AS prev FROM d)
SELECT topic, topic_partition, prev + 1 AS gap_start, message_offset - 1 AS gap_end,
       message_offset - prev - 1 AS missing
FROM l WHERE message_offset - prev > 1 ORDER BY 1, 2, 3
"""

ARCHIVE_PARTITION_STATS = """
SELECT topic, topic_partition, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT message_offset) AS BIGINT) AS distinct_offsets,
       CAST(count(*) - count(DISTINCT message_offset) AS BIGINT) AS repeated_rows,
       min(message_offset) AS min_offset, max(message_offset) AS max_offset
FROM topic_archive GROUP BY 1, 2 ORDER BY 1, 2
"""

CATEGORY_SPELLING_VARIANTS = ALL_FEEDS_CTE + """
, s AS (SELECT lower(trim(category)) AS normal_form, category, CAST(count(*) AS BIGINT) AS posts
        FROM pin WHERE category IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, CAST(count(*) OVER (PARTITION BY normal_form) AS BIGINT) AS spellings FROM s)
SELECT * FROM c WHERE spellings > 1 ORDER BY normal_form, posts DESC, category
"""

POSTER_FOLLOWER_SPREAD = ALL_FEEDS_CTE + """
, s AS (SELECT poster_name, CAST(count(*) AS BIGINT) AS messages,
               CAST(count(DISTINCT follower_count) AS BIGINT) AS distinct_counts,
               min(follower_count) AS min_followers, max(follower_count) AS max_followers
        FROM pin WHERE poster_name IS NOT NULL AND follower_count IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN min_followers <> 0 THEN CAST(max_followers AS DOUBLE) / min_followers END AS spread_ratio
FROM s ORDER BY poster_name
"""

STREAM_ARCHIVE_RECONCILIATION = """
WITH a AS (SELECT regexp_extract(topic, '[^.]*$') AS feed, topic AS i0, CAST(topic_partition AS VARCHAR) AS i1,
                  CAST(message_offset AS VARCHAR) AS i2, CASE WHEN json_valid(value) THEN value END AS v
           FROM topic_archive),
s AS (SELECT CASE stream WHEN 'socialfeed-pin' THEN 'pin' WHEN 'socialfeed-geo' THEN 'geo'
                         WHEN 'socialfeed-user' THEN 'user' END AS feed,
             stream AS i0, shardId AS i1, sequenceNumber AS i2,
             CASE WHEN octet_length(data) > 0 AND json_valid(TRY(decode(data))) THEN TRY(decode(data)) END AS v
      FROM stream_records),
d AS (SELECT 'archive' AS transport, * FROM a UNION ALL SELECT 'stream' AS transport, * FROM s),
k AS (SELECT DISTINCT feed, transport, i0, i1, i2,
             TRY_CAST(json_extract(v, CASE WHEN feed = 'pin' THEN '$.index' ELSE '$.ind' END) AS BIGINT) AS ind
      FROM d
      WHERE feed IN ('pin', 'geo', 'user') AND v IS NOT NULL AND json_type(v) = 'OBJECT'
        AND json_type(v, CASE WHEN feed = 'pin' THEN '$.index' ELSE '$.ind' END) IN ('BIGINT', 'UBIGINT')),
g AS (SELECT feed, ind, CAST(count(*) FILTER (WHERE transport = 'archive') AS BIGINT) AS archive_deliveries,
             CAST(count(*) FILTER (WHERE transport = 'stream') AS BIGINT) AS stream_deliveries
      FROM k WHERE ind IS NOT NULL GROUP BY 1, 2)
SELECT feed, ind, archive_deliveries, stream_deliveries,
       CASE WHEN stream_deliveries = 0 THEN 'stream' ELSE 'archive' END AS missing_from
FROM g WHERE archive_deliveries = 0 OR stream_deliveries = 0 ORDER BY 1, 2
"""
