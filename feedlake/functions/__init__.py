"""Column -> Column expressions, all built from Spark's own functions.

Everything here stays inside whole-stage code generation: no Python UDFs.
"""

from feedlake.functions.columns import (
    NULL_SENTINELS, VIDEO_SENTINEL, POST_SENTINELS, replace_sentinel, expand_count_suffix, lenient_int,
    follower_count_value, int_or_null, strip_save_prefix, parse_utc_timestamp, utc_wall_clock, utc_year,
    utc_month_start, utc_date, utc_hour_start, full_name, coordinates, age_group, payload_text,
    is_json_object, parse_json, json_long_field, wire_time, row_json, base64_line, numeric_order_key,
    byte_length,
)

__all__ = [
    "NULL_SENTINELS", "VIDEO_SENTINEL", "POST_SENTINELS", "replace_sentinel", "expand_count_suffix",
    "lenient_int", "follower_count_value", "int_or_null", "strip_save_prefix", "parse_utc_timestamp",
    "utc_wall_clock", "utc_year", "utc_month_start", "utc_date", "utc_hour_start", "full_name",
    "coordinates", "age_group", "payload_text", "is_json_object", "parse_json", "json_long_field",
    "wire_time", "row_json", "base64_line", "numeric_order_key", "byte_length",
]
