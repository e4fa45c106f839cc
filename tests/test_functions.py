"""Edge cases of the column functions, with ANSI mode on and off."""

from __future__ import annotations

import base64
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions import columns as C


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_follower_count(session):
    values = ["25k", "2M", "613", "1.5k", "3K", "3000M", "", None, " 12 ", "User Info Error", "-7"]
    got = [r[0] for r in one_col(session, values).select(C.follower_count_value("v")).collect()]
    assert got == [25000, 2000000, 613, 1, None, None, None, None, 12, None, -7]


def test_sentinels(session):
    values = [" ", "  ", "Untitled", "untitled", "No description available",
              "No description available Story format", "multi-video(story page format)", "", None]
    got = [r[0] for r in one_col(session, values).select(C.replace_sentinel("v")).collect()]
    assert got == [None, "  ", None, "untitled", "No description available", None, "video", "", None]


def test_save_prefix(session):
    got = [r[0] for r in one_col(session, ["Local save in /data/art", "/data/art"])
           .select(C.strip_save_prefix("v")).collect()]
    assert got == ["/data/art", "/data/art"]


def test_coordinates_and_full_name(session):
    df = session.createDataFrame([(1.0, None, "Ana", "Ruiz"), (None, None, "Ana", None)],
                                 "lat double, lon double, f string, l string")
    got = df.select(C.coordinates("lat", "lon"), C.full_name("f", "l")).collect()
    assert [list(got[0][0]), got[0][1]] == [[1.0, None], "AnaRuiz"]
    assert [list(got[1][0]), got[1][1]] == [[None, None], None]


def test_timestamps_are_utc_whatever_the_session_zone(session):
    values = ["2020-01-02 03:04:05", "2020-01-02T03:04:05", "2020-01-02 03:04:05.25",
              "2020-01-02 03:04:05.123456", "not a date", "0000-00-00 00:00:00", "2020-02-30 00:00:00",
              "2020-01-02", " 2020-01-02 03:04:05"]
    old = session.conf.get("spark.sql.session.timeZone")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0] for r in one_col(session, values)
               .select(F.unix_micros(C.parse_utc_timestamp("v"))).collect()]
    finally:
        session.conf.set("spark.sql.session.timeZone", old)
    base = 1577934245 * 1_000_000
    assert got == [base, base, base + 250000, base + 123456, None, None, None, None, None]


def test_age_group(session):
    got = [r[0] for r in one_col(session, [13, 17, 18, 24, 25, 35, 36, 50, 51, None], "bigint")
           .select(C.age_group("v")).collect()]
    assert got == ["13", "17", "18-24", "18-24", "25-35", "25-35", "36-50", "36-50", "50+", "50+"]


def test_permissive_json(session):
    schema = T.StructType([T.StructField("index", T.LongType()), T.StructField("title", T.StringType())])
    values = ['{"index": 5, "title": "a"}', '{bad', "", '{"index": "7", "title": 5}', '{"index": 1, "x": 2}']
    got = [r[0] for r in one_col(session, values).select(C.parse_json("v", schema)).collect()]
    assert (got[0]["index"], got[0]["title"]) == (5, "a")
    assert (got[1]["index"], got[1]["title"]) == (None, None)
    assert got[2] is None
    assert (got[3]["index"], got[3]["title"]) == (None, "5")
    assert (got[4]["index"], got[4]["title"]) == (1, None)


def test_text_fields_take_text_and_numbers_only(session):
    inner = T.StructType([T.StructField("title", T.StringType()), T.StructField("n", T.LongType())])
    schema = T.StructType([*inner.fields, T.StructField("value", inner)])
    cells = ['true', '{"a": 1}', '[1, 2]', '"true"', '"{x"', '"[y]"', '5', 'null']
    values = [f'{{"title": {c}, "n": 1, "value": {{"title": {c}, "n": 2}}}}' for c in cells]
    got = [r[0] for r in one_col(session, values).select(C.parse_json("v", schema)).collect()]
    expected = [None, None, None, "true", "{x", "[y]", "5", None]
    assert [(r["title"], r["value"]["title"]) for r in got] == [(e, e) for e in expected]
    assert {(r["n"], r["value"]["n"]) for r in got} == {(1, 2)}


def test_json_object_check(session):
    values = ['{"a": 1}', "{}", "[1]", '"x"', "{bad", "", None]
    got = [r[0] for r in one_col(session, values).select(C.is_json_object("v")).collect()]
    assert got == [True, True, False, False, False, False, False]


def test_base64_is_one_line_and_round_trips(session):
    text = "é" * 40 + "x" * 100 + "🍋"
    got = one_col(session, [text]).select(C.base64_line("v")).first()[0]
    assert "\n" not in got and "\r" not in got
    assert base64.b64decode(got).decode("utf-8") == text


def test_row_json_writes_nulls_and_wire_times(session):
    df = session.sql("SELECT 1L AS ind, CAST(NULL AS STRING) AS s, "
                     "TIMESTAMP_NTZ '2020-01-02 03:04:05' AS t0, TIMESTAMP_NTZ '2020-01-02 03:04:05.5' AS t1")
    got = json.loads(df.select(C.row_json(df.schema)).first()[0])
    assert got == {"ind": 1, "s": None, "t0": "2020-01-02 03:04:05", "t1": "2020-01-02 03:04:05.500000"}


def test_numeric_order_key(session):
    values = ["9", "10", "49000000000000000000000000000000000000000000000000000001", "100"]
    got = [r[0] for r in one_col(session, values).orderBy(C.numeric_order_key("v")).collect()]
    assert got == ["9", "10", "100", "49000000000000000000000000000000000000000000000000000001"]
