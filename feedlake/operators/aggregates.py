"""Grouped statistics: exact weighted percentiles, approximate medians and the
most frequent item per group.

The percentile here never gathers a group's rows in one place: rows are first
reduced to (group, value, weight) counts with map-side partial aggregation.  Weights of
a few thousand value ranges tell in which range a rank lies, and only the distinct
values of that range are put in order.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_range(value: Column) -> Column:
    """Number of the range that a numeric value lies in, ascending with the value.  A range
    is about 1.6 % of its values wide, so there are a few thousand, whatever the data."""
    size = value.cast("double")
    return F.floor(F.signum(size) * F.log1p(F.abs(size)) * 64)


def weighted_lower_percentiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float],
                                weight: Column | str | None = None, count: str | None = None) -> DataFrame:
    """Exact lower q-percentiles per group, several in one pass: for each
    ``name: q`` the value at rank ceil(q*n) in ascending order of the group's
    n non-NULL values, each row counting ``weight`` times (1 when omitted);
    NULL for a group with no non-NULL value.  With ``count`` the weighted n is
    returned too.  The median of 1, 2, 3, 4 is 2 (q = 0.5).
    """
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    counts = df.groupBy(*keys, value).agg(F.sum(w).alias("_w")).withColumn("_range", value_range(F.col(value)))
    # First find the range that holds each wanted rank, then order only that range's values.
    in_range = F.sum(F.when(F.col(value).isNotNull(), F.col("_w")).otherwise(0))
    upto = Window.partitionBy(*keys).orderBy(F.col("_range").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranges = (counts.groupBy(*keys, "_range").agg(in_range.alias("_held"))
              .select(*keys, "_range", "_held", F.sum("_held").over(upto).alias("_upto"),
                      F.sum("_held").over(Window.partitionBy(*keys)).alias("_n")))
    before = F.col("_upto") - F.col("_held")
    ranks = {name: F.ceil(F.lit(q) * F.col("_n")) for name, q in quantiles.items()}
    wanted = reduce(or_, [(rank > before) & (rank <= F.col("_upto")) for rank in ranks.values()], F.col("_n") == 0)
    wanted_ranges = ranges.where(wanted).select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_range").alias("_in"),
                                                before.alias("_before"), "_upto", "_n")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys], F.col("_range").eqNullSafe(F.col("_in")))
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(wanted_ranges, same).withColumn("_place", F.col("_before") + F.sum("_w").over(inside))
    aggs = [F.min(F.when((rank > F.col("_before")) & (rank <= F.col("_place")), F.col(value))).alias(name)
            for name, rank in ranks.items()]
    if count:
        aggs.append(F.max("_n").alias(count))
    return ranked.groupBy(*keys).agg(*aggs)


def weighted_lower_percentile(df: DataFrame, keys: list[str], value: str, q: float,
                              weight: Column | str | None = None, out: str = "percentile") -> DataFrame:
    """Exact lower q-percentile per group (see :func:`weighted_lower_percentiles`)."""
    return weighted_lower_percentiles(df, keys, value, {out: q}, weight)


def approx_lower_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 10000,
                        out: str = "median") -> DataFrame:
    """Approximate lower median per group with Spark's quantile sketch: a value
    of the group whose rank is within n/accuracy of ceil(n/2)."""
    return df.groupBy(*keys).agg(F.percentile_approx(value, 0.5, accuracy).alias(out))


def most_frequent(counts: DataFrame, keys: list[str], item: str, count: str) -> DataFrame:
    """From per-(group, item) counts keep, per group, the item with the largest
    count; ties go to the smallest item in binary order."""
    best = F.min(F.struct((-F.col(count)).alias("_neg"), F.col(item).alias("_item")))
    return (counts.groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, F.col("_b._item").alias(item), (-F.col("_b._neg")).alias(count)))


def largest_by(df: DataFrame, keys: list[str], item: str, value: str) -> DataFrame:
    """Per group, the row with the largest ``value``; ties go to the smallest
    ``item`` in binary order."""
    best = F.min(F.struct((-F.col(value).cast("long")).alias("_neg"), F.col(item).alias("_item")))
    return (df.groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, F.col("_b._item").alias(item),
                    (-F.col("_b._neg")).cast(df.schema[value].dataType).alias(value)))
