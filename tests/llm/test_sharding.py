import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from feedlake.llm.sharding import kd_tree_shards, shard_documents
from tests.conftest import tables_dir


def test_shards_of_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.1')}/documents.parquet")
    found = shard_documents(docs, 24)
    sizes = [r["s"] for r in found.groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 24 and max(sizes) < 1.03 * min(sizes)
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    slots = defaultdict(list)
    for r in found.collect():
        text = texts.pop(r["doc_id"])
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
    assert not texts and all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_splits_along_the_widest_dimension(spark):
    rows = [(x, y, 1, (x * 64 + y) * 7919 % (1 << 30)) for x in range(64) for y in range(4)]
    found = kd_tree_shards(spark.createDataFrame(rows, "x int, y int, size long, tie long"), ["x", "y"], 4).collect()
    places = defaultdict(set)
    for r in found:
        places[r["shard"]].add((r["x"], r["y"]))
    assert sorted(map(len, places.values())) == [64] * 4
    # Both dimensions are a whole table wide, so x splits first and y, now wider, next.
    assert sorted((min(p)[0], max(p)[0], min(y for _, y in p), max(y for _, y in p)) for p in places.values()) == \
        [(0, 31, 0, 1), (0, 31, 2, 3), (32, 63, 0, 1), (32, 63, 2, 3)]


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, "", "en", None), (1, "", "en", None), (2, "long " * 50000, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("node", F.lit(1))
    assert shard_documents(docs, 24).count() == 4
    assert shard_documents(docs.limit(0), 24).count() == 0
