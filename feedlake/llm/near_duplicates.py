"""Near-duplicate documents by SimHash fingerprints and covering hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import runs
from feedlake.llm.components import connected_components
from feedlake.sources.tables import read_table

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a whole text as an unsigned number: a bit is set if it is set in
    more than half of the XXH64 hashes (seed 42) of the text's word shingles.
    A-Z are lower-cased, words end at ASCII white space, repeats count.  A text of
    fewer words is one shingle; no words (or no text) give 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    if len(words) <= shingle_words:
        return digest(join(words), 42)
    shingles = zip(*(words[k:] for k in range(shingle_words)))
    hashes = np.fromiter((digest(join(s), 42) for s in shingles), dtype="<u8", count=len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(distance: int) -> list[int]:
    """Bit masks such that two fingerprints which differ in at most ``distance``
    bits agree under at least one of them.

    Every bit position gets a non-zero vector of ``distance + 1`` binary digits, and
    every non-zero vector v makes a mask of the positions whose vector has an odd
    product with v.  The differing positions state at most ``distance`` linear
    conditions, so some v is orthogonal to all of them: its mask holds none."""
    vectors = (1 << (distance + 1)) - 1
    return [sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Edges that connect what is connected in a bucket: one per member at most."""
    found, waiting = [], prints
    while len(waiting):
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            here = queue.pop()
            near = np.bitwise_count(waiting ^ here) <= distance
            if near.any():
                new = waiting[near]
                found += [(int(here), int(x)) for x in new]
                queue.extend(new)
                waiting = waiting[~near]
    return found


def _linked_buckets(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    for table, bounds in runs(batches, ["mask", "key", "left", "right"]):
        prints = table["print"].to_numpy().view(np.uint64)
        sizes, starts = np.diff(bounds), bounds[:-1]
        pairs = starts[sizes == 2]
        a, b = prints[pairs], prints[pairs + 1]
        near = np.bitwise_count(a ^ b) <= distance
        found = np.stack([a[near], b[near]], axis=1)
        more = [e for s, n in zip(starts[sizes > 2], sizes[sizes > 2]) for e in _links(prints[s:s + n], distance)]
        if more:
            found = np.concatenate([found, np.array(more, dtype=np.uint64)])
        if len(found):
            found = np.unique(found, axis=0).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def fingerprint_links(prints: DataFrame, distance: int, block: int = 2000) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints linked by chains of pairs
    at most ``distance`` bits apart.  ``prints``: distinct values of column
    ``print``, stored.

    Fingerprints meet in the buckets of the covering masks.  A bucket of more than
    ``block`` members is dealt out as pairs of blocks, so that no task compares more
    than two blocks at a time and none of its links is lost."""
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(distance)])
    members = (prints.select("print", F.posexplode(masks).alias("mask", "bits"))
               .select("print", "mask", F.col("print").bitwiseAND(F.col("bits")).alias("key")))
    shared = members.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = (members.join(shared, ["mask", "key"]).withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.expr(
                 "IF(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> own))")))
             .select("print", "mask", "key", F.least("own", "other").alias("left"),
                     F.greatest("own", "other").alias("right")))
    keys = ["mask", "key", "left", "right"]
    return (dealt.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(lambda batches: _linked_buckets(batches, distance), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``print`` (the fingerprint as a signed long) and ``component_id``
    for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that a chain of links reaches.  Equal
    fingerprints are one node of the graph, however many documents share them.
    Null texts count as empty; rows that repeat stay repeated; a component without
    any id has a null ``component_id``; an empty table gives an empty result."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle_words)) for t in texts], dtype="int64")

    printed = docs.select(F.col("doc_id"), simhash("text").alias("print")).checkpoint()
    nodes = printed.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(nodes.select("print"), distance))
    rooted = (nodes.join(roots.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("print", "component_id")
    return printed.join(groups, "print").select("doc_id", "print", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the
    smallest id.  A row that repeats stays once; different texts under one id stay
    together, if one of them stands for its group.  A row without an id stays only
    where its group has no row with one."""
    # Stands in for a missing id: from 2^62 on, so that it comes after the real ones.
    own = F.xxhash64("text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(F.col("doc_id").cast("long"), own).alias("key"))
    groups = near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "doc.text"), shingle_words, distance)
    keys = (groups.groupBy(F.col("doc_id").alias("key"))
            .agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count(F.lit(1)).alias("rows"))
            .where("NOT stays OR rows > 1").checkpoint())
    single = keyed.join(keys.select("key"), "key", "left_anti")
    repeated = (keyed.join(keys.where("stays").select("key"), "key", "left_semi")
                .withColumn("text_hash", F.sha2("doc.text", 256)).dropDuplicates(["key", "text_hash"]).drop("text_hash"))
    return single.unionByName(repeated).select(*(F.col("doc")[c].alias(c) for c in docs.columns))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
