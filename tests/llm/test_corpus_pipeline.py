import pytest

import corpus_pipeline
from feedlake.llm.mixing import mix, target_shares


@pytest.fixture()
def many_files(spark):
    """Small results stay in as many files as there are shuffle partitions."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_sequences_follow_the_mix_across_files(spark, scratch, many_files):
    # Only "big" is left at the end of the mix, and its texts are longer, so the last files are the largest.
    rows = [(i, "big" if i % 4 else f"s{i % 3}", "word " * (900 if i % 4 else 300)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    place = {r["doc_id"]: r["position"] for r in mix(docs, target_shares(docs)).collect()}
    stages = dict(corpus_pipeline.STAGES)
    stages["mixing"](spark, docs, "").write.parquet(f"{scratch}/mixed")
    stored = spark.read.parquet(f"{scratch}/mixed")
    assert len(stored.inputFiles()) > 3
    found = stages["packing"](spark, stored, "").orderBy("sequence_id").collect()
    first = [place[r["documents"][0]["doc_id"]] for r in found]
    assert first == sorted(first) and len(found) > 1000
