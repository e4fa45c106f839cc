"""Operators on their own: window forms against grouped forms, row-level joins
against the report's pre-aggregated joins, keyed reductions and encoders."""

from __future__ import annotations

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import columns as C
from feedlake.operators import aggregates, cleaning, keyed, relational
from feedlake.plans import report
from feedlake.sources.archive import clean_feed, raw_feed, read_topic_archive
from tests.conftest import assert_same_rows, tables_dir


@pytest.fixture(scope="module")
def feeds(spark):
    archive = read_topic_archive(spark, f"{tables_dir('odd')}/topic_archive.parquet")
    return {f: clean_feed(archive, f) for f in ("pin", "geo", "user")} | {"raw_pin": raw_feed(archive, "pin")}


def test_row_level_join_matches_copy_products(feeds):
    joined = relational.join_pin_user(feeds["pin"], feeds["user"])
    grouped = joined.groupBy(C.age_group("age").alias("age_group"), "category") \
        .agg(F.count("category").alias("category_count"))
    assert_same_rows(grouped.collect(), report.age_category_counts(feeds["pin"], feeds["user"]).collect())


def test_weighted_percentile_equals_row_level_rank(feeds):
    joined = relational.join_pin_user(feeds["pin"], feeds["user"]).withColumn("age_group", C.age_group("age"))
    got = dict(aggregates.weighted_lower_percentile(joined, ["age_group"], "follower_count", 0.5,
                                                    out="m").collect())
    for group, values in joined.groupBy("age_group").agg(F.collect_list("follower_count")).collect():
        values = sorted(values)
        expected = values[(len(values) + 1) // 2 - 1] if values else None
        assert got[group] == expected


def test_percentiles_of_odd_values(spark):
    """Negative, huge, repeated and missing values, a group without values and one without a name."""
    values = {"hot": [*range(-300, 3000), 2 ** 62, 2 ** 62 + 1, -2 ** 62, None], None: [5, 5, 5, 7, None],
              "none": [None, None], "one": [0]}
    rows = [(g, v, 1 + i % 3) for g, vs in values.items() for i, v in enumerate(vs)]
    quantiles = {"low": 0.01, "mid": 0.5, "high": 0.999, "top": 1.0}
    got = aggregates.weighted_lower_percentiles(spark.createDataFrame(rows, "g string, v bigint, w bigint"), ["g"], "v",
                                                quantiles, "w", count="n")
    got = {r["g"]: r.asDict() for r in got.collect()}
    assert set(got) == set(values)
    for group in values:
        ordered = sorted(v for g, v, w in rows if g == group and v is not None for _ in range(w))
        assert got[group]["n"] == len(ordered)
        for name, q in quantiles.items():
            assert got[group][name] == (ordered[math.ceil(q * len(ordered)) - 1] if ordered else None), (group, name)


def test_percentiles_order_only_values_of_one_range(spark):
    rows = spark.range(10).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    plan = aggregates.weighted_lower_percentile(rows, ["g"], "v", 0.5)._jdf.queryExecution().optimizedPlan().toString()
    windows = [re.sub(r"#\d+L?", "", line) for line in plan.splitlines() if "Window [" in line]
    assert all("[g, _range], [v ASC" in w for w in windows if "v ASC" in w) and any("v ASC" in w for w in windows)


def test_approx_median_is_a_member_near_the_middle(feeds):
    joined = relational.join_pin_user(feeds["pin"], feeds["user"]).withColumn("age_group", C.age_group("age"))
    approx = dict(aggregates.approx_lower_median(joined, ["age_group"], "follower_count").collect())
    for group, values in joined.groupBy("age_group").agg(F.collect_list("follower_count")).collect():
        values = sorted(values)
        if values:
            ranks = [i + 1 for i, v in enumerate(values) if v == approx[group]]
            assert min(abs(r - (len(values) + 1) // 2) for r in ranks) <= len(values) / 10000 + 1


def test_replace_sentinels_matches_the_cleaner(feeds):
    raw = feeds["raw_pin"]
    replaced = cleaning.replace_sentinels(raw)
    cols = [f.name for f in schemas.RAW_PIN.fields if f.name not in ("index", "downloaded", "follower_count",
                                                                      "save_location")]
    assert_same_rows(replaced.select(*cols).collect(), feeds["pin"].select(*cols).collect())


def test_drop_nulls_and_dedupe(feeds):
    geo = feeds["geo"].select("ind", "country")
    clean = relational.drop_null_rows(geo)
    assert clean.where(F.col("ind").isNull() | F.col("country").isNull()).count() == 0
    deduped = keyed.dedupe_by_key(feeds["pin"].select("poster_name", "follower_count", "ind")
                                  .where(F.col("poster_name").isNotNull()), ["poster_name"], "follower_count")
    best = dict(feeds["pin"].where(F.col("poster_name").isNotNull()).groupBy("poster_name")
                .agg(F.max("follower_count")).collect())
    assert {r.poster_name: r.follower_count for r in deduped.collect()} == best


def test_filter_between_is_inclusive_at_midnight(spark):
    df = spark.createDataFrame([("2022-12-31 00:00:00",), ("2022-12-31 00:00:01",), ("2018-01-01 00:00:00",),
                                ("2017-12-31 23:59:59",), (None,)], "t string") \
        .select(C.parse_utc_timestamp("t").alias("ts"))
    kept = relational.filter_between(df, "ts", "2018-01-01", "2022-12-31").count()
    assert kept == 2


def test_flatten_struct(spark):
    df = spark.sql("SELECT 1 AS a, named_struct('x', 2, 'y', 'z') AS s")
    assert relational.flatten_struct(df, "s").columns == ["a", "x", "y"]
