import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm import language, quality
from feedlake.llm.common import first_by_hash, is_held_out
from tests.conftest import tables_dir


def test_first_by_hash_takes_the_smallest_of_each_group(spark):
    rows = spark.range(20000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("h"))
    groups = {g: sorted(r["h"] for r in rows.where(F.col("g") == g).collect()) for g in range(3)}
    found = first_by_hash(rows, "g", {g: len(h) for g, h in groups.items()}, 100).collect()
    assert sorted(map(tuple, found)) == sorted((g, h) for g, hashes in groups.items() for h in hashes[:100])
    assert first_by_hash(rows, "g", {}, 100).count() == 0


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet")
    found = language.identify(docs, language.train(docs)).where(is_held_out(F.col("doc_id"))).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    assert np.mean([r["rejected"] for r in found]) < 0.02


def test_language_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "12 + 34 = 46 !!"), (4, "und das ist ein Haus " * 20000), (4, "und"), (None, "the house")]
    docs = spark.createDataFrame(rows, "score int, text string")
    model = language.fit(["the house is on the hill " * 3] * 10 + ["das Haus ist auf dem Berg und " * 3] * 10, ["en"] * 10 + ["de"] * 10)
    found = language.identify(docs, model)
    assert found.columns == ["text", "lang_pred", "score", "rejected"]
    assert [r["lang_pred"] for r in found.collect()] == ["und", "und", "und", "de", "de", "en"]
    assert {r["lang_pred"] for r in language.identify(docs, language.fit([], [])).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = "lorem ipsum dolor sit amet " * 40
    whole = np.sort(np.concatenate(list(language.subwords(text))))
    monkeypatch.setattr(language, "PART", 100)
    assert np.array_equal(whole, np.sort(np.concatenate(list(language.subwords(text)))))


def test_quality_of_held_out_documents(spark):
    folder = tables_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = quality.score_documents(docs, quality.train(docs, labels)).join(labels, "doc_id").where(is_held_out(F.col("doc_id")))
    good = found.where("quality = 1").agg(F.avg("predicted")).first()[0]
    bad = found.where("quality = 0").agg(F.avg("predicted")).first()[0]
    assert good > 0.99 and bad < 0.1


def test_quality_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "\n\n\n"), (4, "A good line of text.\n" * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    model = quality.fit(["A line of plain text.\nAnd one more."] * 20 + ["$$$ %% &&& !!\n### @@ ||"] * 20, np.array([1] * 20 + [0] * 20))
    found = quality.score_documents(docs, model).collect()
    assert all(0 <= r["score"] <= 1 for r in found) and found[3]["predicted"] == 1
    assert quality.score_documents(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("sizes", [[1], [4, 1, 3], [2, 5]])
def test_line_marginals_equal_enumeration(sizes):
    import itertools
    rng = np.random.default_rng(1)
    own, links = rng.normal(size=sum(sizes)), rng.normal(size=(2, 2))
    first = np.concatenate([[0], np.cumsum(sizes)])
    forward, backward = quality.chain_odds(own, first, links)
    found = 1 / (1 + np.exp(-(own + forward + backward)))
    for a, b in zip(first, first[1:]):
        chances = np.zeros(b - a)
        total = 0
        for labels in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(np.dot(labels, own[a:b]) + sum(links[x, y] for x, y in zip(labels, labels[1:])))
            total += weight
            chances += weight * np.array(labels)
        assert np.allclose(found[a:b], chances / total)


def test_more_than_200_languages(spark):
    """Languages made up for the test: each has its own few words."""
    rng = random.Random(3)
    words = {f"l{n:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(4)] for n in range(205)}
    rows = [(n * 100 + i, lang, " ".join(rng.choices(own, k=12))) for n, (lang, own) in enumerate(words.items()) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.train(docs)
    assert model.languages == sorted(words)
    found = language.identify(docs, model).where("lang = lang_pred").count()
    assert found > 0.9 * len(rows)
