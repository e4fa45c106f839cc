import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm import common
from feedlake.llm.url_filter import RULES, bloom_filter, judge, judged_pages
from tests.conftest import tables_dir


def plain_verdict(url, rules):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    fits = []
    for rule, verdict in rules:
        own, slash, rest = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + rest):
            fits.append((len(rule), len(own), rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


URLS = [None, "", "no address", "http://", "http://example.net", "http://example.net/", "HTTPS://Sub.EXAMPLE.net/en/a?b#c",
        "https://example.net/EN/a", "http://badexample.com/de/", "http://example.com/de/", "http://a.b.example.com/de/x/y",
        "http://x.org/fr/", "http://x.org/fr", "http://İ.org/fr/", "x://y.net://z/en/", "http://example.net:80/en/",
        "http://.net/a", "http://net/", "http://org?/fr/", "http://a.net/\nb", "http://" + "a." * 5000 + "net/" + "b/" * 5000]


@pytest.mark.parametrize("small", [True, False])
def test_verdicts_equal_a_plain_search(spark, monkeypatch, small):
    if not small:
        monkeypatch.setattr("feedlake.llm.common.small_side", lambda df: df)
    rules = [*RULES, ("example.com/de", "allow"), ("b.example.com/", "allow"), ("x.org", "block")]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(URLS * 3)], "page_id long, url string, host string")
    found = judge(pages, spark.createDataFrame([*rules, ("", "block"), (None, "block")], "rule string, verdict string"))
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {r["page_id"]: tuple(r)[2:] for r in found.collect()} == {i: plain_verdict(u, rules) for i, u in enumerate(URLS * 3)}
    assert found.count() == 3 * len(URLS)


def test_pages_keep_columns_of_any_name(spark):
    own = ["page", "key", "_may", "_fit", "_part", "_parts", "_rows", "labels"]
    pages = spark.createDataFrame([(u, *range(len(own))) for u in URLS], ["url", *own])
    found = judge(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    assert found.columns == ["url", *own, "host", "path", "rule", "verdict"]
    assert {r["url"]: tuple(r)[1:] for r in found.collect()} == {u: (*range(len(own)), *plain_verdict(u, RULES)) for u in URLS}


def test_pages(spark):
    folder = tables_dir("sf0.01")
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = {r["page_id"]: tuple(r)[1:] for r in judged_pages(spark, folder).collect()}
    assert found == {i: plain_verdict(u, RULES) for i, u in urls.items()}


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [tuple(r) for r in judge(pages, none).collect()] == [(1, "http://a.net/", "a.net", "/", None, "allow")]
    assert judge(pages.limit(0), spark.createDataFrame(RULES, "rule string, verdict string")).collect() == []


def test_filter_passes_all_listed_and_few_others(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"))
    known = bloom_filter(keys)
    hashes = lambda df: np.array([r[0] for r in df.select(F.xxhash64("key")).collect()])
    assert known.may_hold(hashes(keys)).all()
    others = spark.range(20_000).select(F.concat(F.lit("other"), "id").alias("key"))
    assert known.may_hold(hashes(others)).mean() < 0.01
    tight = bloom_filter(keys, most_bytes=1024)
    assert tight.words.nbytes == 1024 and tight.may_hold(hashes(keys)).all()


def test_join_spreads_frequent_keys(spark, monkeypatch):
    monkeypatch.setattr("feedlake.llm.common.small_side", lambda df: df)
    left = spark.range(60_000).select("id", F.when(F.col("id") < 50_000, 7).otherwise(F.col("id")).alias("key"))
    right = spark.createDataFrame([(7, "hot"), (50_001, "cold")], "key long, what string")
    found = common.spread_join(left, right, ["key"], "left")
    assert {r["what"]: r["count"] for r in found.groupBy("what").count().collect()} == {"hot": 50_000, "cold": 1, None: 9_999}
