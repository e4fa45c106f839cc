"""The three feed cleaners and the message decoder that feeds them.

Batch and streaming jobs share these functions, so a row is cleaned the same
way whichever path it takes.  Every cleaner is one projection: no row is ever
added or removed.  A cleaner can be asked for some of its columns only; the
decoder then parses only the JSON fields those columns need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.functions import columns as C

# Cleaned column -> (raw fields it is computed from, expression).
_PIN: dict[str, tuple[list[str], Callable[[], Column]]] = {
    "ind": (["index"], lambda: C.int_or_null("index")),
    "unique_id": (["unique_id"], lambda: C.replace_sentinel("unique_id")),
    "title": (["title"], lambda: C.replace_sentinel("title")),
    "description": (["description"], lambda: C.replace_sentinel("description")),
    "follower_count": (["follower_count"],
                       lambda: C.lenient_int(C.expand_count_suffix(C.replace_sentinel("follower_count")))),
    "poster_name": (["poster_name"], lambda: C.replace_sentinel("poster_name")),
    "tag_list": (["tag_list"], lambda: C.replace_sentinel("tag_list")),
    "is_image_or_video": (["is_image_or_video"], lambda: C.replace_sentinel("is_image_or_video")),
    "image_src": (["image_src"], lambda: C.replace_sentinel("image_src")),
    "save_location": (["save_location"], lambda: C.strip_save_prefix(C.replace_sentinel("save_location"))),
    "category": (["category"], lambda: C.replace_sentinel("category")),
}
_GEO: dict[str, tuple[list[str], Callable[[], Column]]] = {
    "ind": (["ind"], lambda: F.col("ind")),
    "country": (["country"], lambda: F.col("country")),
    "coordinates": (["latitude", "longitude"], lambda: C.coordinates("latitude", "longitude")),
    "timestamp": (["timestamp"], lambda: C.parse_utc_timestamp("timestamp")),
}
_USER: dict[str, tuple[list[str], Callable[[], Column]]] = {
    "ind": (["ind"], lambda: F.col("ind")),
    "user_name": (["first_name", "last_name"], lambda: C.full_name("first_name", "last_name")),
    "age": (["age"], lambda: F.col("age")),
    "date_joined": (["date_joined"], lambda: C.parse_utc_timestamp("date_joined")),
}
_RULES = {"pin": _PIN, "geo": _GEO, "user": _USER}


def raw_fields(feed: str, columns: list[str] | None = None) -> T.StructType:
    """The raw schema needed to compute ``columns`` (all columns by default)."""
    if columns is None:
        return schemas.RAW[feed]
    needed = {f for c in columns for f in _RULES[feed][c][0]}
    return T.StructType([f for f in schemas.RAW[feed].fields if f.name in needed])


def decode_messages(df: DataFrame, feed: str, text: Column | str = "value",
                    keep: list[str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Parse each message text into the feed's raw, typed columns (or those of
    ``schema``), one output row per message.  ``keep`` lists input columns to
    carry along (offsets, metadata).

    The parsed struct is unpacked with ``inline`` over a one-element array.
    Filters on the parsed fields (explicit ones, and the not-NULL key filters
    that Spark infers for joins) then stay above the parse instead of being
    pushed below it as a second copy of the JSON parse.
    """
    parsed = C.parse_json(text, schema or schemas.RAW[feed])
    return df.select(*(keep or []), F.inline(F.array(parsed)))


def _clean(raw: DataFrame, feed: str, keep: list[str] | None, columns: list[str] | None) -> DataFrame:
    wanted = columns or schemas.CLEAN_COLUMNS[feed]
    rules = _RULES[feed]
    return raw.select(*[F.col(k) for k in (keep or [])], *[rules[c][1]().alias(c) for c in wanted])


def clean_pin(raw: DataFrame, keep: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Clean raw post rows.

    Placeholder cells become NULL (the story-page media type becomes 'video');
    follower text such as '25k' or '3M' becomes an int; the key is narrowed to
    int as ``ind``; the local-save prefix is shortened; ``downloaded`` is left
    out.
    """
    return _clean(raw, "pin", keep, columns)


def clean_geo(raw: DataFrame, keep: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Clean raw location rows: coordinates array and a parsed UTC timestamp."""
    return _clean(raw, "geo", keep, columns)


def clean_user(raw: DataFrame, keep: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Clean raw profile rows: joined user name and a parsed UTC sign-up time."""
    return _clean(raw, "user", keep, columns)


CLEANERS = {"pin": clean_pin, "geo": clean_geo, "user": clean_user}


def clean_messages(df: DataFrame, feed: str, text: Column | str = "value",
                   keep: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Decode message texts of one feed and clean them; with ``columns`` only
    those cleaned columns are produced and only their JSON fields parsed."""
    raw = decode_messages(df, feed, text, keep, raw_fields(feed, columns))
    return CLEANERS[feed](raw, keep, columns)


def replace_sentinels(df: DataFrame, mapping: dict[str, str | None] | None = None,
                      columns: list[str] | None = None) -> DataFrame:
    """Whole-cell replacement in every text column (or ``columns``): each key
    of ``mapping`` becomes its value, None meaning NULL.  The default mapping
    is the posting service's placeholders (see ``functions.columns``)."""
    if mapping is None:
        mapping = {s: None for s in C.NULL_SENTINELS} | {C.VIDEO_SENTINEL: "video"}
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    targets = set(columns if columns is not None else text)

    def swap(name: str) -> Column:
        expr = F.col(name)
        for old, new in mapping.items():
            expr = F.when(F.col(name) == F.lit(old), F.lit(new).cast("string")).otherwise(expr)
        return expr.alias(name)
    return df.select(*[swap(c) if c in targets else F.col(c) for c in df.columns])
