import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.llm.packing import best_two_fit, pack, packed_sequences, piece_bounds, token_ids
from tests.conftest import tables_dir

tokenizers = pytest.importorskip("tokenizers")


@cache
def json_tokenizer():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def tokenizer():
    return json_tokenizer()


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text(alphabet="ab 's\n\t'1é中! ", max_size=60))
def test_ids_equal_the_json_tokenizer(text):
    made = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_ids(text, os.environ["TOKENIZER_DIR"]).tolist() == made.encode(text, add_special_tokens=False).ids + [2]


def test_piece_bounds():
    assert piece_bounds(5, 4) == [(0, 1), (1, 4)]
    assert piece_bounds(8, 4) == [(0, 4), (4, 4)]
    assert piece_bounds(3, 4) == [(0, 3)]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=20))
def test_bins_hold_every_document_once(counts):
    bins = best_two_fit(counts, 40)
    held = Counter()
    for lengths, times in bins:
        assert sum(lengths) <= 40 and times > 0
        for length in lengths:
            held[length] += times
    assert held == Counter(counts)


def test_two_documents_replace_the_smallest():
    # 7 + 2 leaves a gap of 1; in place of the 2 fit 1 + 2 of the unpacked.
    assert best_two_fit({7: 1, 2: 2, 1: 1}, 10)[0] == ((7, 2, 1), 1)
    # 60 + 30 leaves 10; the pair 20 + 19 fits the 40 more tightly than the 30.
    assert sorted(best_two_fit({60: 1, 30: 1, 20: 1, 19: 1}, 100)[0][0]) == [19, 20, 60]


def test_documents_in_sequences(spark, tokenizer):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet")
    ids = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    rows = pack(docs, 1024).collect()
    places, lengths = defaultdict(list), Counter()
    for r in rows:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        assert len(ids[r["doc_id"]]) > 1024 or r["piece"] == 0
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        lengths[r["doc_id"]] += r["length"]
    assert lengths == {d: len(x) for d, x in ids.items()}
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(places) <= 1.02 * sum(lengths.values()) / 1024 + 1


def test_packed_sequences_hold_every_token_once(spark, tokenizer):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").repartition(3)
    ids = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    whole = sum(map(len, ids.values()))
    for window in (1 << 24, 20_000):
        rows = packed_sequences(docs, 1024, window_tokens=window).collect()
        assert len({r["sequence_id"] for r in rows}) == len(rows) <= 1.02 * whole / 1024 + 3 + 3 * whole / window
        starts, found = defaultdict(list), defaultdict(dict)
        for d, x in ids.items():
            starts[d] = [start for start, _ in piece_bounds(len(x), 1024)] + [len(x)]
        for r in rows:
            at = 0
            for doc_id, start in r["documents"]:
                length = starts[doc_id][starts[doc_id].index(start) + 1] - start
                assert start not in found[doc_id]
                found[doc_id][start] = r["tokens"][at:at + length]
                at += length
            assert at == len(r["tokens"]) <= 1024
        assert {d: sum((parts[s] for s in sorted(parts)), []) for d, parts in found.items()} == ids


def test_packed_sequences_keep_the_order_of_documents(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("word " * 200).alias("text")).coalesce(1)
    rows = packed_sequences(docs, 1024).orderBy("sequence_id").collect()
    first = [r["documents"][0]["doc_id"] for r in rows]
    assert first == sorted(first)
    assert all(max(m["doc_id"] for m in r["documents"]) - first[i] < 6 for i, r in enumerate(rows))


def test_odd_rows(spark):
    rows = [(1, None, 3), (1, None, 3), (None, "", 3), (4, "word " * 30000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    found = pack(docs, 64).collect()
    assert sorted((r["doc_id"], r["length"]) for r in found if r["doc_id"] == 1) == [(1, 1), (1, 1)]
    assert len({(r["sequence_id"], r["offset"]) for r in found}) == len(found)
    assert pack(docs.limit(0), 64).count() == 0
    sequences = packed_sequences(docs, 64).collect()
    assert Counter(m["doc_id"] for r in sequences for m in r["documents"]) == Counter(r["doc_id"] for r in found)
    assert packed_sequences(docs.limit(0), 64).count() == 0
