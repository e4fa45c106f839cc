"""DuckDB SQL that states the cleaned feeds independently of Spark.

These fragments are common table expressions over the raw ``topic_archive``
table.  The test suite uses them (inside the report SQL of each query) to check
the Spark jobs against a second engine.
"""

# Raw typed field of a JSON message: integers only when the JSON token is an
# integer, doubles for any number, text for anything that is not null.
_LONG = "CASE WHEN json_type(v, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.{f}') AS BIGINT) END"
_DOUBLE = "CASE WHEN json_type(v, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(v, '$.{f}') AS DOUBLE) END"
_TEXT = "json_extract_string(v, '$.{f}')"


def _field(kind: str, f: str) -> str:
    return kind.format(f=f)


def _objects(feed: str) -> str:
    """Messages of one feed with ``v``: the value when it is one JSON object, else NULL."""
    return (f"(SELECT *, CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v FROM "
            f"(SELECT *, CASE WHEN json_valid(value) THEN value END AS v0 FROM topic_archive "
            f"WHERE ends_with(topic, '.{feed}')))")


def _sentinel(f: str) -> str:
    return (f"CASE WHEN {f} IN (' ', 'No description available Story format', 'Untitled', 'User Info Error', "
            f"'Image src error.', 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e', 'No Title Data Available') THEN NULL "
            f"WHEN {f} = 'multi-video(story page format)' THEN 'video' ELSE {f} END")


def _utc_time(f: str) -> str:
    return (f"CASE WHEN regexp_matches({f}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?$') "
            f"THEN TRY_CAST(replace({f}, 'T', ' ') AS TIMESTAMP) END")


_PIN_TEXT = ["unique_id", "title", "description", "poster_name", "follower_count", "tag_list",
             "is_image_or_video", "image_src", "save_location", "category"]

RAW_PIN_CTE = ("raw_pin AS (SELECT topic, topic_partition, message_offset, "
               + _field(_LONG, "index") + " AS index, "
               + ", ".join(_field(_TEXT, f) + f" AS {f}" for f in _PIN_TEXT)
               + " FROM " + _objects("pin") + ")")

_FOLLOWER = ("CASE WHEN regexp_extract(replace(replace(fc, 'M', '000000'), 'k', '000'), "
             "'^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) <> '' THEN TRY_CAST(regexp_extract(replace(replace(fc, 'M', "
             "'000000'), 'k', '000'), '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER) END")

CLEAN_PIN_CTE = (RAW_PIN_CTE + ", pin_s AS (SELECT topic, topic_partition, message_offset, index, "
                 + ", ".join(_sentinel(f) + f" AS {f}" for f in _PIN_TEXT) + " FROM raw_pin)"
                 + ", pin AS (SELECT topic, topic_partition, message_offset, TRY_CAST(index AS INTEGER) AS ind, "
                 "unique_id, title, description, " + _FOLLOWER.replace("fc", "follower_count")
                 + " AS follower_count, poster_name, tag_list, is_image_or_video, image_src, "
                 "replace(save_location, 'Local save in /', '/') AS save_location, category FROM pin_s)")

CLEAN_GEO_CTE = ("geo_r AS (SELECT topic, topic_partition, message_offset, "
                 + _field(_LONG, "ind") + " AS ind, " + _field(_TEXT, "timestamp") + " AS ts_text, "
                 + _field(_DOUBLE, "latitude") + " AS latitude, " + _field(_DOUBLE, "longitude") + " AS longitude, "
                 + _field(_TEXT, "country") + " AS country FROM " + _objects("geo") + "), "
                 "geo AS (SELECT topic, topic_partition, message_offset, ind, country, latitude, longitude, "
                 + _utc_time("ts_text") + " AS timestamp FROM geo_r)")

CLEAN_USER_CTE = ("user_r AS (SELECT topic, topic_partition, message_offset, "
                  + _field(_LONG, "ind") + " AS ind, " + _field(_TEXT, "first_name") + " AS first_name, "
                  + _field(_TEXT, "last_name") + " AS last_name, " + _field(_LONG, "age") + " AS age, "
                  + _field(_TEXT, "date_joined") + " AS dj_text FROM " + _objects("user") + "), "
                  "usr AS (SELECT topic, topic_partition, message_offset, ind, first_name || last_name AS user_name, age, "
                  + _utc_time("dj_text") + " AS date_joined FROM user_r)")

AGE_GROUP = ("CASE WHEN age < 18 THEN CAST(age AS VARCHAR) WHEN age <= 24 THEN '18-24' WHEN age <= 35 THEN '25-35' "
             "WHEN age <= 50 THEN '36-50' ELSE '50+' END")

ALL_FEEDS_CTE = f"WITH {CLEAN_PIN_CTE}, {CLEAN_GEO_CTE}, {CLEAN_USER_CTE}"

ARCHIVE_CLEAN_POSTS = ALL_FEEDS_CTE + """
SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video, image_src,
       save_location, category FROM pin
"""

ARCHIVE_CLEAN_LOCATIONS = ALL_FEEDS_CTE + """
SELECT ind, country, [latitude, longitude] AS coordinates, timestamp FROM geo
"""

ARCHIVE_CLEAN_PROFILES = ALL_FEEDS_CTE + """
SELECT ind, user_name, age, date_joined FROM usr
"""
