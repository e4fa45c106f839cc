"""Column expressions used by the cleaners, reports and encoders.

All functions take and return :class:`pyspark.sql.Column` objects and use only
built-in Spark functions, so Catalyst can fold, push down and code-generate them.
They never raise on bad input, whatever the session's ANSI setting: bad text
gives NULL instead.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

__all__ = [
    "NULL_SENTINELS", "VIDEO_SENTINEL", "POST_SENTINELS",
    "replace_sentinel", "expand_count_suffix", "lenient_int", "follower_count_value",
    "int_or_null", "strip_save_prefix", "parse_utc_timestamp", "utc_wall_clock",
    "utc_year", "utc_month_start", "utc_date", "utc_hour_start", "full_name",
    "coordinates", "age_group", "payload_text", "is_json_object", "parse_json",
    "json_long_field", "wire_time", "row_json", "base64_line", "numeric_order_key",
    "byte_length",
]

# Placeholder cells that the posting service writes instead of a missing value.
# Whole, case-sensitive cells equal to one of these become NULL.
NULL_SENTINELS = [
    " ",
    "No description available Story format",
    "Untitled",
    "User Info Error",
    "Image src error.",
    "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "No Title Data Available",
]
# The story-page media type, which cleaning reports as plain video.
VIDEO_SENTINEL = "multi-video(story page format)"
POST_SENTINELS = NULL_SENTINELS + [VIDEO_SENTINEL]

# Text of a count such as "613", " 12.5 ", "-3": sign and integer part in group 1.
_COUNT_TEXT = r"^ *([+-]?[0-9]+)([.][0-9]*)? *\z"
# Date and time, space or 'T' between them, optional fraction of up to 6 digits.
_WIRE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_sentinel(c: Column | str) -> Column:
    """Whole-cell placeholder replacement for one text column."""
    c = _col(c)
    return (F.when(c.isin(NULL_SENTINELS), F.lit(None).cast("string"))
            .when(c == VIDEO_SENTINEL, F.lit("video"))
            .otherwise(c))


def expand_count_suffix(c: Column | str) -> Column:
    """Textual suffix expansion: every 'M' becomes '000000', every 'k' '000'."""
    return F.replace(F.replace(_col(c), F.lit("M"), F.lit("000000")), F.lit("k"), F.lit("000"))


def lenient_int(c: Column | str) -> Column:
    """Integer part of a decimal text ('1.5000' -> 1) as int; NULL when not a
    number or beyond 32 bits."""
    digits = F.regexp_extract(_col(c), _COUNT_TEXT, 1)
    return F.when(digits != "", digits.try_cast(T.IntegerType()))


def follower_count_value(raw: Column | str) -> Column:
    """Cleaned follower count of a raw follower text ('25k' -> 25000)."""
    return lenient_int(expand_count_suffix(replace_sentinel(raw)))


def int_or_null(c: Column | str) -> Column:
    """Narrow a bigint to int; values beyond 32 bits become NULL."""
    return _col(c).try_cast(T.IntegerType())


def strip_save_prefix(c: Column | str) -> Column:
    """'Local save in /data/x' -> '/data/x', wherever the prefix occurs."""
    return F.replace(_col(c), F.lit("Local save in /"), F.lit("/"))


def parse_utc_timestamp(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS[.ffffff]' (space or 'T') as a UTC instant.

    The explicit offset makes the result independent of the session time zone.
    Anything else, including impossible dates such as '0000-00-00 00:00:00',
    gives NULL.
    """
    c = _col(c)
    text = F.concat(F.regexp_replace(c, "T", " "), F.lit("+00:00"))
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))
    return F.when(c.rlike(_WIRE_TIME), parsed)


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time (timestamp_ntz) of an instant, in any session zone."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_year(ts: Column | str) -> Column:
    """Calendar year of an instant in UTC, as int."""
    return F.year(utc_wall_clock(ts)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(ts))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour (the same instant in any zone)."""
    micros = F.unix_micros(_col(ts))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, hour))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name immediately followed by last name; NULL if either is NULL."""
    return F.concat(_col(first), _col(last))


def coordinates(lat: Column | str, lon: Column | str) -> Column:
    """Two-element [latitude, longitude] array; never NULL itself."""
    return F.array(_col(lat).cast("double"), _col(lon).cast("double"))


def age_group(age: Column | str) -> Column:
    """Report age band: under 18 the age itself as text, then 18-24, 25-35,
    36-50; anything else, NULL included, '50+'."""
    age = _col(age)
    return (F.when(age < 18, age.cast("string"))
            .when(age <= 24, F.lit("18-24"))
            .when(age <= 35, F.lit("25-35"))
            .when(age <= 50, F.lit("36-50"))
            .otherwise(F.lit("50+")))


def payload_text(data: Column | str) -> Column:
    """Record payload bytes read as UTF-8 text; NULL if they are no valid UTF-8."""
    text = _col(data).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def byte_length(data: Column | str) -> Column:
    """Length in bytes of a binary payload (0 for empty)."""
    return F.octet_length(_col(data)).cast("long")


def is_json_object(text: Column | str) -> Column:
    """True when the text is one complete JSON object."""
    return _complete_json(text, T.MapType(T.StringType(), T.StringType())).isNotNull()


def _complete_json(text: Column | str, kind: T.DataType, any_text: bool = False) -> Column:
    """One complete JSON value read as ``kind``, else NULL.

    Spark's parser stops at the end of the first value, so the text is read as a
    field of an object whose last field is only reached if the text adds nothing but
    further fields.  Text that may do so is also read as an array, which has no fields:
    it must be the only element."""
    whole = T.StructType([T.StructField("value", kind), T.StructField("feedlake_complete", T.BooleanType())])
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(F.concat(F.lit('{"value":'), _col(text), F.lit(',"feedlake_complete":true}')), whole, options)
    one = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    alone = ~F.rlike(_col(text), F.lit(r"\}\s*,")) | F.coalesce(F.size(one) == 1, F.lit(False))
    # Through an array, so that the text is parsed once for both fields.
    complete = F.filter(F.array(read), lambda r: r["feedlake_complete"] & alone)
    typed = (lambda r: r["value"]) if any_text else (lambda r: _well_typed(r["value"], kind, _col(text)))
    return F.get(F.transform(complete, typed), F.lit(0))


def _text_fields(read: Column, kind: T.DataType) -> list[Column]:
    if isinstance(kind, T.StringType):
        return [read]
    if isinstance(kind, T.StructType):
        return [c for f in kind.fields for c in _text_fields(read.getField(f.name), f.dataType)]
    return []


def _well_typed(read: Column, kind: T.DataType, text: Column) -> Column:
    """``read`` with NULL for text fields that hold another kind of value in ``text``.

    Spark's parser turns any value into text.  Only messages with a field that looks
    like a boolean, an array or an object are looked at again."""
    looks = [t.isin("true", "false") | t.startswith("[") | t.startswith("{") for t in _text_fields(read, kind)]
    if not looks:
        return read
    return F.when(reduce(or_, looks), _only_texts(read, kind, F.try_parse_json(text))).otherwise(read)


def _only_texts(read: Column, kind: T.StructType, raw: Column, path: str = "$") -> Column:
    """The struct ``read`` with NULL for text fields that are a boolean, an array or
    an object in ``raw``, the same JSON as a variant."""
    fields = []
    for f in kind.fields:
        value, at = read.getField(f.name), f"{path}.{f.name}"
        if isinstance(f.dataType, T.StructType):
            value = _only_texts(value, f.dataType, raw, at)
        elif isinstance(f.dataType, T.StringType):
            found = F.schema_of_variant(F.try_variant_get(raw, at, "variant"))
            value = F.when(~F.coalesce(F.rlike(found, F.lit("^(BOOLEAN|ARRAY|OBJECT)")), F.lit(False)), value)
        fields.append(value.alias(f.name))
    return F.when(read.isNotNull(), F.struct(*fields))


def parse_json(text: Column | str, schema: T.StructType, any_text: bool = False) -> Column:
    """Permissive JSON parse: missing, null or wrongly typed fields give NULL (a
    number in a text field becomes its text), extra fields are ignored, text that is
    not one complete object gives NULL in every field.  With ``any_text``, text fields
    take any value as its JSON text."""
    nothing = F.from_json(F.lit("{}"), schema)
    return F.coalesce(_complete_json(text, schema, any_text), F.when(F.trim(_col(text)) != "", nothing))


def json_long_field(text: Column | str, field: str) -> Column:
    """A JSON integer field of an object as bigint; NULL when missing, null,
    quoted or not an integer."""
    schema = T.StructType([T.StructField(field, T.LongType())])
    return parse_json(text, schema).getField(field)


def wire_time(ts: Column | str) -> Column:
    """Format a timestamp_ntz as 'YYYY-MM-DD HH:MM:SS', adding '.ffffff' only
    when the time has a fraction of a second."""
    ts = _col(ts)
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", whole).otherwise(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def row_json(df_schema: T.StructType, columns: list[str] | None = None) -> Column:
    """One flat JSON object of a row's columns in order: NULL written as null,
    times as wire text, other values as JSON numbers or strings."""
    fields = [f for f in df_schema.fields if columns is None or f.name in columns]
    parts = []
    for f in fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            c = wire_time(c)
        elif isinstance(f.dataType, T.TimestampType):
            c = wire_time(utc_wall_clock(c))
        parts.append(c.alias(f.name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def base64_line(text: Column | str) -> Column:
    """Standard padded base64 of the UTF-8 bytes of a text, on one line."""
    return F.regexp_replace(F.base64(F.encode(_col(text), "UTF-8")), "[\r\n]", "")


def numeric_order_key(digits: Column | str) -> Column:
    """Sortable text of a non-negative decimal number of any length (sequence
    numbers are wider than any Spark numeric type): the count of its digits, then
    the digits, without leading zeros."""
    significant = F.ltrim(_col(digits), F.lit("0"))
    return F.concat(F.lpad(F.length(significant).cast("string"), 10, "0"), significant)
