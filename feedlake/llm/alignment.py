"""Alignment of two tokenizers' tokens over the same text.

Where both tokenizers end a token, the text can be cut into groups of tokens that
cover the same bytes.  A stretch of text gives a fragment: tokens before its first
such place, whole groups, and tokens after its last.  Fragments join in any order of
brackets, so stretches of one document can be worked on by different tasks."""

from __future__ import annotations

import hashlib
import os
import pickle
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tokens import byte_ids, byte_ranks
from feedlake.sources.tables import read_table, work_root

#: A link's code is the first tokenizer's id times this, plus the second's id.
SECOND_IDS = 1 << 15
#: Fragments joined by one task at each level of the tree.
JOINED = 64
#: Here both tokenizers end a token whatever stands around: no token of the byte-level
#: one has white space after other characters, and none of the other has a space there.
SAFE_CUT = re.compile(r"(?<=\w) (?=.)", re.DOTALL)


class Tokens(NamedTuple):
    """Ids and end positions (in bytes of the document) of both tokenizers' tokens in a
    stretch, and where the stretch starts."""
    start: int
    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray


class Groups(NamedTuple):
    """Whole groups: how many tokens and groups, their ids as text, and
    the code of every link (as 32-bit numbers)."""
    n_a: int
    n_b: int
    count: int
    text: bytes
    links: bytes


class Fragment(NamedTuple):
    """``groups`` is None if no place in the stretch ends tokens of both; all its tokens
    are in ``before`` then.  ``exact`` tells whether the tokens spell out the text."""
    before: Tokens
    groups: Groups | None
    after: Tokens
    exact: bool


@cache
def _names() -> np.ndarray:
    """Each id as text: followed by a comma, then by the sign that ends a group's side."""
    return np.array([b"%d%s" % (i, sign) for sign in (b",", b"|", b";") for i in range(1 << 16)], dtype=object)


@cache
def _pieces(folder: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    spelt = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
             for i, name in enumerate(names)]
    return model, spelt, np.array([len(s) for s in spelt])


@cache
def _byte_lengths(folder: str) -> np.ndarray:
    lengths = np.zeros(1 << 16, dtype=np.int64)
    for token, number in byte_ranks(folder).items():
        lengths[number] = len(token)
    return lengths


def tokenised(text: str, folder: str, start: int = 0) -> tuple[Tokens, bool]:
    """Both tokenizers' tokens of a space and ``text``, and whether they spell it out."""
    model, spelt, lengths = _pieces(folder)
    a = np.array(byte_ids(" " + text, folder, plain=True), dtype=np.int32)
    pieces = model.encode(text)
    b = np.array(pieces, dtype=np.int32)
    whole = b" " + text.encode()
    tokens = Tokens(start, a, start + np.cumsum(_byte_lengths(folder)[a]), b, start + np.cumsum(lengths[b]))
    exact = len(a) > 0 and tokens.a_ends[-1] == start + len(whole) and b"".join(map(spelt.__getitem__, pieces)) == whole
    return tokens, bool(exact)


def whole_groups(tokens: Tokens) -> Groups:
    """The groups of a stretch that begins and ends where both tokenizers end a token."""
    start, a, a_ends, b, b_ends = tokens
    ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    a_past, b_past = np.searchsorted(a_ends, ends, "right"), np.searchsorted(b_ends, ends, "right")
    # In the text, a group's first ids come before its second ones.
    a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
    names = np.empty(len(a) + len(b), dtype=np.int64)
    a_at = np.arange(len(a)) + np.concatenate([[0], b_past])[a_group]
    b_at = np.arange(len(b)) + a_past[b_group]
    names[a_at], names[b_at] = a, b
    names[a_at[a_past - 1]] += 1 << 16
    names[b_at[b_past - 1]] += 2 << 16
    # Tokens overlap from the first one that ends after a's start to the last that starts before its end.
    first = np.searchsorted(b_ends, np.concatenate([[start], a_ends])[:-1], "right")
    past = np.searchsorted(np.concatenate([[start], b_ends])[:-1], a_ends, "left")
    times = past - first
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    links = np.repeat(a, times) * SECOND_IDS + b[np.repeat(first, times) + nth]
    return Groups(len(a), len(b), len(ends), b"".join(_names()[names].tolist()), links.astype(np.int32).tobytes())


def _end(tokens: Tokens) -> int:
    return max(int(ends[-1]) if len(ends) else tokens.start for ends in (tokens.a_ends, tokens.b_ends))


def _nothing(at: int) -> Tokens:
    return Tokens(at, *[np.zeros(0, np.int64)] * 4)


def _part(tokens: Tokens, low: int, high: int) -> Tokens:
    """Tokens that end after ``low`` and not after ``high``."""
    a, b = (slice(*np.searchsorted(ends, [low, high], "right")) for ends in (tokens.a_ends, tokens.b_ends))
    return Tokens(max(low, tokens.start), tokens.a[a], tokens.a_ends[a], tokens.b[b], tokens.b_ends[b])


NOT_EXACT = Fragment(_nothing(0), None, _nothing(0), False)


def fragment(tokens: Tokens, exact: bool) -> Fragment:
    if not exact:
        return NOT_EXACT
    last = _end(tokens)
    common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    if not len(common):
        return Fragment(tokens, None, _nothing(last), True)
    groups = whole_groups(_part(tokens, int(common[0]), int(common[-1])))
    return Fragment(_part(tokens, tokens.start, int(common[0])), groups, _part(tokens, int(common[-1]), last), True)


def _add_tokens(x: Tokens, y: Tokens) -> Tokens:
    return Tokens(x.start, *(np.concatenate(both) for both in zip(x[1:], y[1:])))


def _add_groups(*parts: Groups) -> Groups:
    n_a, n_b, count, text, links = zip(*parts)
    return Groups(sum(n_a), sum(n_b), sum(count), b"".join(text), b"".join(links))


def joined(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two stretches, the second right after the first."""
    if not (x.exact and y.exact):
        return NOT_EXACT
    if x.groups is None:
        return Fragment(_add_tokens(x.before, y.before), y.groups, y.after, True)
    between = _add_tokens(x.after, y.before)
    if y.groups is None:
        return Fragment(x.before, x.groups, between, True)
    return Fragment(x.before, _add_groups(x.groups, whole_groups(between), y.groups), y.after, True)


def stretches(text: str, chars: int) -> Iterator[tuple[int, int, int, str]]:
    """Cut a text into stretches of ``chars`` characters: first and last position (in
    bytes of a space and the text), and the text that tells their tokens with the
    position where that starts.  It goes from the last safe cut before the stretch to
    the first one after it."""
    cuts = np.array([0, *(m.start() for m in SAFE_CUT.finditer(text)), len(text)])
    bounds = [*range(0, len(text), chars), len(text)]
    sizes = [len(text[x:y].encode()) for x, y in zip(bounds, bounds[1:])]
    at = np.concatenate([[0], np.cumsum(sizes)]) + 1
    at[0] = 0
    for nth, (x, y) in enumerate(zip(bounds, bounds[1:])):
        low = int(cuts[np.searchsorted(cuts, x, "right") - 1])
        high = int(cuts[np.searchsorted(cuts, y, "left")])
        # The space at a safe cut is the one that comes before every tokenised text.
        start = int(at[nth]) - len(text[low:x].encode()) - (1 if low == 0 and x > 0 else 0)
        yield int(at[nth]), int(at[nth + 1]), start, text[low + 1 if low else 0:high]


def stretch_fragment(low: int, high: int, start: int, text: str, folder: str) -> Fragment:
    tokens, exact = tokenised(text, folder, start)
    return fragment(_part(tokens, low, high), exact)


class Alignment(NamedTuple):
    """What ``align`` tells of a document."""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    groups_sha256: str = ""
    groups: str = ""
    codes: np.ndarray = np.zeros(0, np.int32)
    times: np.ndarray = np.zeros(0, np.int32)


KINDS = dict(n_a="long", n_b="long", n_groups="long", n_links="long", groups_sha256="string", groups="string",
             codes="array<int>", times="array<int>")
SCHEMA = ", ".join(f"{name} {kind}" for name, kind in KINDS.items())


def alignment(groups: Groups, with_groups: bool) -> Alignment:
    """The alignment of a document from its groups."""
    links, text = np.frombuffer(groups.links, np.int32), groups.text[:-1]
    codes, times = np.unique(links, return_counts=True)
    return Alignment(groups.n_a, groups.n_b, groups.count, len(links), hashlib.sha256(text).hexdigest(),
                     text.decode() if with_groups else "", codes, times.astype(np.int32))


def align_text(text: str, folder: str, with_groups: bool = False) -> Alignment:
    tokens, exact = tokenised(text, folder)
    return alignment(whole_groups(tokens), with_groups) if text and exact else Alignment()


def align_fragment(whole: Fragment, with_groups: bool = False) -> Alignment:
    """The alignment of a document from the fragment of its whole text."""
    if whole.groups is None:
        return Alignment()
    return alignment(_add_groups(whole_groups(whole.before), whole.groups), with_groups)


def _arrays(found: list[Alignment]) -> list[pa.Array]:
    *plain, codes, times = zip(*found)
    bounds = pa.array(np.cumsum([0, *map(len, codes)]), pa.int32())
    return [*map(pa.array, plain), *(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(c))) for c in (codes, times))]


def align(docs: DataFrame, folder: str | None = None, stretch_chars: int = 1 << 17,
          with_groups: bool = False) -> DataFrame:
    """``docs`` without ``text``, with the alignment of both tokenizers' tokens of a space and the text.

    ``n_a``, ``n_b``: tokens.  ``n_groups``, ``groups_sha256``: groups, and the digest of their
    ids written as ``a1,a2|b1;a3|b2``, which ``groups`` holds if asked for.  ``n_links``: pairs of
    tokens that overlap.  ``codes``, ``times``: the different pairs of ids among them, and how
    often each comes.  Texts longer than ``stretch_chars`` are cut into stretches that tasks
    share; their fragments are joined as a tree.

    Null and empty texts, and those that the tokens don't spell out, have no tokens.  Rows
    that repeat stay repeated; an empty table gives an empty result; columns of these names
    are replaced.  ``docs`` must give the same rows when it is computed again."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = docs.drop(*KINDS)
    kept = [c for c in docs.columns if c != "text"]
    size = F.coalesce(F.length("text"), F.lit(0))

    def align_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                *others, texts = batch.slice(at, 100).columns
                found = [align_text(t.as_py() or "", folder, with_groups) for t in texts]
                yield pa.RecordBatch.from_arrays([*others, *_arrays(found)], [*kept, *KINDS])

    @F.pandas_udf("array<struct<nth:int,low:long,high:long,start:long,window:string>>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("nth", "low", "high", "start", "window"), (nth, *stretch)))
                                    for nth, stretch in enumerate(stretches(t, stretch_chars))])

    @F.pandas_udf("binary")
    def read(low: pd.Series, high: pd.Series, start: pd.Series, window: pd.Series) -> pd.Series:
        return pd.Series([pickle.dumps(stretch_fragment(x, y, at, text, folder))
                          for x, y, at, text in zip(low, high, start, window)], dtype=object)

    @F.pandas_udf("binary")
    def join(parts: pd.Series) -> pd.Series:
        return parts.map(lambda row: pickle.dumps(reduce(joined, (pickle.loads(p["fragment"]) for p in row))))

    def align_joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                *others, whole = batch.slice(at, 1).columns
                found = align_fragment(pickle.loads(whole[0].as_py()), with_groups)
                yield pa.RecordBatch.from_arrays([*others, *_arrays([found])], [*kept, *KINDS])

    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    schema = f"{plain}, {SCHEMA}" if kept else SCHEMA
    short = docs.where(size <= stretch_chars).select(*kept, "text").mapInArrow(align_rows, schema)
    longest = docs.agg(F.max(size)).first()[0] or 0
    if longest <= stretch_chars:
        return short
    parts = (docs.where(size > stretch_chars)
             .select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("doc"), cut("text").alias("cuts"))
             .select("row", "doc", F.inline("cuts")).repartition("row", "nth")
             .select("row", "doc", "nth", read("low", "high", "start", "window").alias("fragment")))
    left = -(-longest // stretch_chars)
    while left > 1:
        left = -(-left // JOINED)
        near = F.sort_array(F.collect_list(F.struct("nth", "fragment")))
        parts = (parts.groupBy("row", F.floor(F.col("nth") / JOINED).cast("int").alias("nth"))
                 .agg(F.first("doc").alias("doc"), near.alias("parts"))
                 .select("row", "doc", "nth", join("parts").alias("fragment")))
    return short.unionAll(parts.select(*(F.col("doc")[c].alias(c) for c in kept), "fragment").mapInArrow(align_joined, schema))


def with_link_counts(aligned: DataFrame, most_pairs: int = 1 << 21) -> DataFrame:
    """``aligned``, as ``align`` gives it and stored, with ``n_best`` and ``count_sum`` in place of its links.

    The count of a pair of ids is the number of rows that hold it linked.  ``count_sum`` adds it
    up over a row's links; ``n_best`` are the links whose count is the highest of their first id.
    Up to ``most_pairs`` of the most frequent pairs are sent to every task; links of all others
    are joined with their counts, so that no frequent pair is ever one task's work."""
    first_id = F.floor(F.col("code") / SECOND_IDS).cast("int")
    counts = (aligned.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("a", first_id).checkpoint())
    highest = counts.groupBy("a").agg(F.max("rows").alias("highest"))
    counts = counts.join(highest, "a").select("code", "rows", (F.col("rows") == F.col("highest")).alias("best"))
    # Pairs by the power of two below their count: 64 numbers at most.
    sizes = dict(map(tuple, counts.groupBy(F.floor(F.log2("rows")).cast("int")).count().collect()))
    least, held = max(sizes, default=0) + 1, 0
    while least > 0 and held + sizes.get(least - 1, 0) <= most_pairs:
        least -= 1
        held += sizes.get(least, 0)
    often = F.col("rows") >= 1 << least
    table = counts.where(often).orderBy("code").toPandas()
    sent = aligned.sparkSession.sparkContext.broadcast(
        (table["code"].to_numpy(np.int32), table["rows"].to_numpy(np.int64), table["best"].to_numpy(bool)))

    @F.pandas_udf("n_best long, count_sum long, codes array<int>, times array<int>")
    def look_up(codes: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, rows, best = sent.value
        found = []
        for code, n in zip(codes, times):
            at = np.searchsorted(known, code)
            there = at < len(known)
            there[there] = known[at[there]] == code[there]
            at = at[there]
            found.append((int(n[there][best[at]].sum()), int((n[there] * rows[at]).sum()), code[~there], n[~there]))
        return pd.DataFrame(found, columns=["n_best", "count_sum", "codes", "times"])

    kept = [c for c in aligned.columns if c not in ("codes", "times", "n_best", "count_sum")]
    told = aligned.select(*kept, look_up("codes", "times").alias("_told"))
    if least == 0:
        return told.select(*kept, "_told.n_best", "_told.count_sum")
    told = told.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = (told.select("_row", F.explode(F.arrays_zip("_told.codes", "_told.times")).alias("_link"))
            .select("_row", F.col("_link.codes").alias("code"), F.col("_link.times").alias("times"))
            .join(counts.where(~often), "code").groupBy("_row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
                 F.sum(F.col("times") * F.col("rows")).alias("_sum")))
    more = lambda told_so_far, name: (F.col(f"_told.{told_so_far}") + F.coalesce(name, F.lit(0))).alias(told_so_far)
    return told.join(rare, "_row", "left").select(*kept, more("n_best", "_best"), more("count_sum", "_sum"))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and links of both tokenizers' tokens in every document."""
    folder = f"{work_root(spark)}/document_alignment/{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    align(docs).drop("groups").write.option("compression", "zstd").parquet(folder)
    return with_link_counts(spark.read.parquet(folder)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
