from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake.llm.mixing import mix, mixed_documents, target_shares, with_mix_time
from tests.conftest import tables_dir


def furthest_off(found, block_rows=16):
    """Largest distance, in blocks, of any source from its share in any prefix.  What
    sources that ran out leave goes to the others by their shares."""
    rows = sorted(found, key=lambda r: r["position"])
    shares, counts = {r["mixed_source"]: r["share"] for r in rows}, Counter(r["mixed_source"] for r in rows)
    ends = sorted(shares, key=lambda s: counts[s] / shares[s])
    got, time, weight, off = Counter(), 0.0, sum(shares.values()), 0.0
    for past, row in enumerate(rows, 1):
        got[row["mixed_source"]] += 1
        left = 1.0
        while ends and (until := (counts[ends[0]] / shares[ends[0]] - time) * weight) < left:
            left, time = left - max(until, 0), counts[ends[0]] / shares[ends[0]]
            weight -= shares[ends.pop(0)]
        time += left / weight if ends else 0
        if past % 7 == 0:
            off = max(off, *(abs(got[s] - min(counts[s], share * time)) for s, share in shares.items()))
    return off / block_rows


@pytest.mark.parametrize("sizes", [
    {"a": 900, "b": 400, "c": 9, "d": 1},
    {None: 3000, "big": 4000} | {f"s{i:03}": 5 + i % 40 for i in range(300)},
    {"big": 5000} | {f"equal{i:03}": 16 for i in range(250)},
    # Nearly equal sources beside one with half of the mix.
    {"half": 90_000} | {f"near{i:03}": 20 + i % 11 for i in range(60)},
    {"half": 250_000} | {f"near{i:03}": 1 + i % 3 for i in range(400)},
])
def test_no_source_is_a_block_off_its_share(spark, sizes):
    rows = [(source,) for source, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string")
    found = mix(docs, target_shares(docs)).collect()
    assert sorted(r["position"] for r in found) == list(range(len(rows)))
    assert sorted(r["doc_id"] for r in found) == list(range(len(rows)))
    assert {r["source"]: round(r["share"] ** 2) for r in found} == sizes
    assert furthest_off(found) < 1


def test_nearly_equal_sources_beside_a_large_one(spark):
    """600 sources of almost the same share and one with as much as all of them."""
    rows = [(f"s{i:03}",) for i in range(600) for _ in range(40 + i % 5)] + [("half",)] * 30_000
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string")
    shares = spark.createDataFrame([(f"s{i:03}", 1 + i / 1e5) for i in range(600)] + [("half", 600.0)], "mixed_source string, share double")
    assert furthest_off(mix(docs, shares).collect()) < 1


@pytest.mark.parametrize("shares", [(3.0, 1.0), (0.37, 0.63), (1.0, 1.0), (9.7, 0.3)])
def test_two_sources_as_by_a_plain_scheduler(spark, shares):
    """At every place, the released row that is due first; of two, that of the source that runs out first."""
    rows = [(i, "ab"[i % 2]) for i in range(400)]
    found = mix(spark.createDataFrame(rows, "doc_id long, source string"),
                spark.createDataFrame(list(zip("ab", shares)), "mixed_source string, share double")).collect()
    part = {s: share / sum(shares) for s, share in zip("ab", shares)}
    done, order = Counter(), []
    while max(done.values(), default=0) < 200:
        released = [s for s in "ab" if (done[s] - 0.5) / part[s] <= len(order) + 1]
        order.append(min(released, key=lambda s: (round((done[s] + 0.5) / part[s], 9), 200 / part[s], s)))
        done[order[-1]] += 1
    got = [r["source"] for r in sorted(found, key=lambda r: r["position"])][:len(order)]
    assert got == order


def test_documents_follow_given_shares(spark):
    rows = [(i, ["a", "b", None, "rare"][0 if i % 2 else i % 8 // 2]) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    shares = spark.createDataFrame([("a", 3), ("b", 1)], "mixed_source string, share int")
    found = sorted(mix(docs, shares, block_rows=4, other_share=0.5).collect(), key=lambda r: r["position"])
    assert sorted(r["doc_id"] for r in found) == list(range(800))
    assert len({r["position"] for r in found}) == 800
    for past in range(5, 125, 5):
        here = Counter(r["mixed_source"] for r in found if r["slot"] < past)
        assert here["a"] == 4 * 3 * past // 5 and here["b"] == 4 * past // 5
    ordered = with_mix_time(docs, shares, other_share=0.5).orderBy("mix_time", "mixed_source")
    assert [r["doc_id"] for r in ordered.collect()] == [r["doc_id"] for r in found]


def test_shares_and_odd_rows(spark):
    rows = [(1, "x", 0)] * 81 + [(2, "y", 0)] * 9 + [(None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, position int").withColumns(
        {c: F.lit(1) for c in ("_chunk", "doc", "nth", "rows", "one", "_place")})
    shares = target_shares(docs)
    assert {r["mixed_source"]: r["share"] for r in shares.collect()} == {"x": 9, "y": 3, "": 1}
    assert mix(docs, shares).count() == 91 and mix(docs, shares.limit(0)).count() == 91
    assert mix(docs.limit(0), shares).count() == 0 and target_shares(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(spark, capsys):
    mixed_documents(spark, tables_dir("sf0.001")).explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_every_document_has_a_position(spark, folder):
    found = mixed_documents(spark, tables_dir(folder))
    assert found.count() == found.select("position").distinct().count() == 1000
