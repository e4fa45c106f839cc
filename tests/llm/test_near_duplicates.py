import itertools
import random

import numpy as np
import pytest
import xxhash

from feedlake.llm.components import connected_components
from feedlake.llm.near_duplicates import (covering_masks, fingerprint, fingerprint_links, keep_one_of_each_group,
                                          near_duplicate_groups)
from tests.conftest import tables_dir


def plain_fingerprint(text, n=4):
    words = [w for w in _ascii_split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _ascii_split(text):
    import re
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def plain_components(items, near):
    root = {i: i for i in items}
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in itertools.combinations(items, 2):
        if near(a, b):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in items}


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "ÄPFEL und BIRNEN X", "a b c d", "a a a a a a a a a",
                                  "The\x0bquick\x0cbrown\r\nfox jumps OVER it all"])
def test_fingerprint_equals_its_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 2, 4])
def test_masks_cover_every_close_pair(distance):
    masks, rng = covering_masks(distance), random.Random(5)
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), distance))
        assert any(difference & m == 0 for m in masks)


def test_links_and_components_equal_brute_force(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(25)}
    signed = [int(np.array([p], dtype=np.uint64).view(np.int64)[0]) for p in prints]
    unsigned = dict(zip(signed, prints))
    expected = plain_components(sorted(signed), lambda a, b: (unsigned[a] ^ unsigned[b]).bit_count() <= 4)
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    for block in (2000, 4):
        found = dict(connected_components(fingerprint_links(table, 4, block=block)).collect())
        assert {p: found.get(p, p) for p in signed} == expected


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000}


def test_groups_on_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet")
    rows = {r["doc_id"]: fingerprint(r["text"]) for r in docs.collect()}
    expected = plain_components(sorted(rows), lambda a, b: (rows[a] ^ rows[b]).bit_count() <= 4)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()} == expected
    kept = [r["doc_id"] for r in keep_one_of_each_group(docs).collect()]
    assert sorted(kept) == sorted(set(expected.values()))


def test_odd_rows(spark):
    rows = [(1, None, 7), (2, "", 7), (2, "", 7), (None, "word " * 50000, 7), (5, "word " * 50000, 7), (6, "other text", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = sorted(near_duplicate_groups(docs).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in found] == sorted([(1, 1), (2, 1), (2, 1), (None, 5), (5, 5), (6, 6)], key=str)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 5, 6]
    nameless = docs.unionByName(spark.createDataFrame([(None, "nobody knows this one", 7)] * 3, docs.schema))
    assert sorted((r["doc_id"] for r in keep_one_of_each_group(nameless).collect()), key=str) == [1, 5, 6, None]
    assert near_duplicate_groups(docs.limit(0)).count() == 0 == keep_one_of_each_group(docs.limit(0)).count()
