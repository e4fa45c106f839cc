"""Verdicts on page addresses from a list of rules for hosts and paths.

A blocked Bloom filter of the listed addresses goes to every task.  Only pages that
may be listed take part in the join that tells for certain."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import spread_join
from feedlake.sources.tables import read_table

#: A block is one cache line's half: eight words of 32 bits, of which a key sets one bit each.
WORDS, WORD_BITS = 8, 32
BITS_PER_KEY = 16

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of an address, as they stand in it; both are
    empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"://([^/?#]*+)([^?#]*+)", n), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


class BloomFilter:
    """Tells for hashes of 64 bits that they are not listed, or may be.

    The upper 24 bits of a hash pick a block, the lower 40 a bit in each of its words."""

    def __init__(self, blocks: pd.DataFrame, count: int):
        self.words = np.zeros((count, WORDS), dtype=np.uint32)
        self.words[blocks["block"]] = blocks.drop(columns="block").to_numpy(np.int64) & 0xFFFFFFFF

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bits = hashes.astype(np.int64).view(np.uint64)
        block = self.words[(bits >> np.uint64(40)) % np.uint64(len(self.words))]
        places = (bits[..., None] >> (np.arange(WORDS, dtype=np.uint64) * np.uint64(5))) & np.uint64(31)
        return ((block >> places.astype(np.uint32)) & 1).all(axis=-1)


def bloom_filter(keys: DataFrame, most_bytes: int = 1 << 24) -> BloomFilter:
    """The filter of column ``key``, whose blocks are filled by all tasks.  It never takes
    more than ``most_bytes``: of a longer list, more addresses pass it in vain."""
    count = min(keys.count() * BITS_PER_KEY // (WORDS * WORD_BITS) + 1, most_bytes * 8 // (WORDS * WORD_BITS), 1 << 24)
    hashed = keys.select(F.xxhash64("key").alias("h")).withColumn("block", F.expr(f"shiftrightunsigned(h, 40) % {count}"))
    words = [F.expr(f"bit_or(shiftleft(1, cast(shiftrightunsigned(h, {5 * i}) & 31 AS int)))").alias(f"w{i}")
             for i in range(WORDS)]
    return BloomFilter(hashed.groupBy("block").agg(*words).toPandas(), count)


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", filter_bytes: int = 1 << 24) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides on their ``url``, and its ``verdict``.

    ``rules`` has a ``rule``, a host and the start of a path such as ``example.net/en/``, and its
    ``verdict``.  It fits its host and all subdomains where the path starts with the rule's.
    The longest rule decides, of equally long ones that with the longer host; a rule with
    several verdicts has the greatest of them (``block``, not ``allow``).  Pages that no rule
    fits, those without an address included, have a null rule and the verdict ``otherwise``.

    All rows stay, repeated ones too; columns of these names are replaced; null or empty
    rules are ignored."""
    host = F.substring_index("rule", "/", 1)
    lowered = F.translate(host, ascii_uppercase, ascii_lowercase)
    listed = (rules.where("rule <> ''")
              .select(F.concat(lowered, F.substring("rule", F.length(host) + 1, F.length("rule"))).alias("key"), "verdict")
              .groupBy("key").agg(F.max("verdict").alias("verdict")).checkpoint())
    # What to cut from an address to look it up: labels of the host, characters of the path.
    labels = F.size(F.split(F.substring_index("key", "/", 1), r"\."))
    letters = F.length("key") - F.length(F.substring_index("key", "/", 1))
    shapes = sorted(map(tuple, listed.select(labels.alias("labels"), letters.alias("letters")).distinct().collect()))
    known = pages.sparkSession.sparkContext.broadcast(bloom_filter(listed, filter_bytes))

    @F.pandas_udf("array<boolean>")
    def may_hold(hashes: pd.Series) -> pd.Series:
        return pd.Series(list(known.value.may_hold(np.stack(hashes)))) if len(hashes) else pd.Series([], dtype=object)

    host, path = url_parts(F.col("url"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    # The page stays in one column, so that its own ones clash with none here.
    urls = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"))
    if not shapes:
        return urls.select("page.*", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    keys = F.array(*(F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, size)) for n, size in shapes))
    probed = urls.withColumn("_may", may_hold(F.transform(keys, lambda key: F.xxhash64(key))))
    possible = F.exists("_may", lambda x: x)
    hits = (probed.where(possible).select("host", "path", F.explode(F.filter(keys, lambda _, i: F.get("_may", i))).alias("key"))
            .distinct())
    strength = F.struct(F.length("key"), F.length(F.substring_index("key", "/", 1)))
    fits = (spread_join(hits, listed, ["key"]).groupBy("host", "path")
            .agg(F.max_by(F.struct("key", "verdict"), strength).alias("_fit")).checkpoint())
    found = probed.where(possible).drop("_may")
    found = spread_join(found, fits, ["host", "path"], "left").select(*urls.columns, "_fit.key", "_fit.verdict")
    passed = probed.where(~possible).select(*urls.columns, F.lit(None).alias("key"), F.lit(None).alias("verdict"))
    return found.unionAll(passed).select("page.*", "host", "path", F.col("key").alias("rule"),
                                         F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's address."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge(pages, spark.createDataFrame(RULES, "rule string, verdict string")).drop("url")
