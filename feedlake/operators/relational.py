"""Row-level relational helpers: the feed joins as joined rows, NULL-row
removal, inclusive time windows and struct flattening.

The reports do not use the row-level joins (they sum copy-count products
instead, see ``plans/report.py``); these are for callers that need the joined
rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.plans.report import utc_bound


def join_on_key(pin: DataFrame, other: DataFrame) -> DataFrame:
    """Inner equi-join of cleaned posts with another cleaned feed on ``ind``:
    NULL keys never match, a key with n and m copies gives n*m rows, one ``ind``
    column (bigint) is kept."""
    return pin.withColumn("ind", F.col("ind").cast("long")).join(other, "ind", "inner")


def join_pin_geo(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts joined to their locations."""
    return join_on_key(pin, geo)


def join_pin_user(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Posts joined to their authors' profiles."""
    return join_on_key(pin, user)


def drop_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop a row when any of ``columns`` (default: all) is NULL."""
    return df.dropna("any", subset=columns)


def filter_between(df: DataFrame, col: str, lo: str, hi: str) -> DataFrame:
    """Keep rows whose instant lies in [lo, hi]; a date-only bound means
    midnight UTC, so the last day after 00:00:00 is outside."""
    return df.where(F.col(col).between(utc_bound(lo), utc_bound(hi)))


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Promote the fields of a struct column to top-level columns."""
    return df.select(*[c for c in df.columns if c != col], f"{col}.*")
