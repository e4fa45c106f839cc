import math

import numpy as np
import pytest

from feedlake.llm.nearest_neighbours import embedding_neighbours, hashed_neighbours, nearest_neighbours
from feedlake.llm.top_products import embedding_top_products, largest_products, top_products
from feedlake.llm.vectors import search_in_blocks, usable_vectors
from tests.conftest import tables_dir


def brute_force(vectors, queries, k):
    """vectors, queries: {id: components}."""
    return {(q, rank): (i, s) for q in queries for rank, (s, i) in enumerate(sorted(
        ((-sum(a * b for a, b in zip(queries[q], v)), i) for i, v in vectors.items() if i != q))[:k], 1) for s in [-s]}


@pytest.mark.parametrize("kind", ["alike", "lengths", "copies", "clusters"])
def test_largest_products_equal_brute_force(kind):
    rng = np.random.default_rng(2)
    v = rng.integers(-9, 9, size=(3000, 8)).astype(float)
    if kind == "lengths":
        v = np.floor(v * rng.pareto(1, size=(3000, 1)) * 3)
    if kind == "copies":
        v[:1500] = v[0]
    if kind == "clusters":
        v = np.floor(100 * rng.normal(size=(30, 8)))[rng.integers(30, size=3000)] + rng.integers(0, 3, size=(3000, 8))
    ids = rng.permutation(3000)
    pick = np.flatnonzero(ids % 60 == 0)
    rows, found, scores = largest_products(ids[pick], v[pick], ids, v, 5)
    got = {}
    for r, i, s in zip(rows, found, scores):
        q = int(ids[pick][r])
        got[q, 1 + sum(a == q for a, _ in got)] = (int(i), s)
    assert got == brute_force({int(i): x for i, x in zip(ids, v)}, {int(ids[p]): v[p] for p in pick}, 5)


def test_embedding_products(spark):
    folder = tables_dir("sf0.01")
    rows = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in embedding_top_products(spark, folder).collect()}
    assert found == brute_force(rows, {i: v for i, v in rows.items() if i % 50 == 0}, 5)


def test_blocks_give_the_same_answer(spark):
    rng = np.random.default_rng(4)
    table = spark.createDataFrame([(i, [float(x) for x in rng.integers(-5, 5, 4)]) for i in range(400)], "vec_id long, vector array<double>")
    queries = table.where("vec_id % 7 = 0")
    whole = sorted(map(str, search_in_blocks(table, queries, 3, largest_products).select("query_id", "rank", "vec_id").collect()))
    cut = search_in_blocks(table, queries, 3, largest_products, block_rows=50, query_rows=9)
    assert sorted(map(str, cut.select("query_id", "rank", "vec_id").collect())) == whole


def test_neighbours_are_mostly_the_true_ones(spark):
    folder = tables_dir("sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    ids, v = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], dtype=np.float64)
    place = {int(i): n for n, i in enumerate(ids)}
    found = embedding_neighbours(spark, folder).collect()
    hits = total = 0
    near = {}
    for r in found:
        near.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(float(v[place[r["query_id"]]] @ v[place[r["vec_id"]]]), abs=1e-12)
    for q in ids[ids % 20 == 0]:
        scores = v @ v[place[int(q)]]
        scores[place[int(q)]] = -9
        hits += len(set(ids[np.argsort(-scores)[:20]].tolist()) & set(near[int(q)]))
        total += 20
    assert hits / total >= 0.93


@pytest.mark.parametrize("kind", ["unit", "one very long", "log-normal"])
def test_recall_whatever_the_lengths(kind):
    rng = np.random.default_rng(8)
    v = rng.normal(size=(2000, 64))
    v /= np.linalg.norm(v, axis=1)[:, None]
    if kind == "one very long":
        v[3] *= 50
    if kind == "log-normal":
        v *= rng.lognormal(size=(2000, 1))
    ids = np.arange(2000)
    rows, found, _ = hashed_neighbours(ids[::20], v[::20], ids, v, 20, tables=16, probes=8)
    hits = 0
    for n, i in enumerate(ids[::20]):
        scores = v @ v[i]
        scores[i] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(found[rows == n]))
    assert hits / 2000 >= 0.9


def test_all_others_are_neighbours_where_they_are_few(spark):
    rng = np.random.default_rng(9)
    rows = [(i, [float(x) for x in rng.normal(size=64)]) for i in range(16)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = nearest_neighbours(table, table.where("vec_id = 3"), 20).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(found)] == [(n, i) for (_, n), (i, _) in brute_force(dict(rows), {3: rows[3][1]}, 20).items()]


def test_neighbours_of_copies_and_other_lengths(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [1.0, 2.0, 0.5]) for i in range(300)] + [(1000 + i, [float(x) for x in rng.normal(size=3) * (i % 5 + 1)]) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = nearest_neighbours(table, table.where("vec_id IN (7, 1001)"), 5, tables=24, probes=4).collect()
    exact = brute_force(dict(rows), {i: v for i, v in rows if i in (7, 1001)}, 5)
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found} == {key: i for key, (i, _) in exact.items()}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf]), (None, [1.0]), (6, [3.0]), (50, [1.0, 1.0])]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "v")
    assert sorted(r["vec_id"] for r in table.collect()) == [1, 6, 50]
    found = top_products(table, table.where("vec_id = 50"), 5).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found) == [(1, 1, 3), (2, 6, 3)]
    assert top_products(table.limit(0), table, 5).count() == 0 == top_products(table, table.limit(0), 5).count()
    assert nearest_neighbours(table.limit(0), table, 5).count() == 0
