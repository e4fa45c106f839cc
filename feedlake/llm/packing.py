"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import number_rows
from feedlake.llm.tokens import byte_ids
from feedlake.sources.tables import read_table

END_ID = 2


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """Ids of a whole text, then the end id."""
    return np.array([*byte_ids(text or "", folder), END_ID], dtype="<u4")


def piece_bounds(length: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all of ``size``, but for a first one
    that takes what is over."""
    first = length % size or size
    return [(0, first)] + [(at, size) for at in range(first, length, size)]


def token_pieces(docs: DataFrame, size: int, folder: str) -> DataFrame:
    """Token pieces of every document: ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            for at in range(0, batch.num_rows, 500):
                found = []
                for i, text in zip(range(at, batch.num_rows), texts.slice(at, 500)):
                    ids = token_ids(text.as_py(), folder)
                    for piece, (start, length) in enumerate(piece_bounds(len(ids), size)):
                        found.append((i, piece, start, length, zlib.crc32(ids[start:start + length].tobytes())))
                row, *columns = zip(*found)
                out = [doc_ids.take(pa.array(row)), *(pa.array(c, pa.int64()) for c in columns)]
                yield pa.RecordBatch.from_arrays(out, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece long, start long, length long, ids_crc32 long"
    return (docs.select("doc_id", "text").mapInArrow(cut, schema)
            .withColumn("piece", F.col("piece").cast("int")))


def _best_pair(left: np.ndarray, room: int) -> tuple[int, int] | None:
    """Two unpacked lengths whose sum is the largest that fits into ``room``."""
    lengths = np.flatnonzero(left[:room + 1])
    if not len(lengths):
        return None
    partner = np.searchsorted(lengths, room - lengths, side="right") - 1
    # A length may pair with itself only if two documents have it.
    same = (partner >= 0) & (lengths[partner] == lengths) & (left[lengths] < 2)
    partner = np.where(same, partner - 1, partner)
    sums = np.where(partner >= 0, lengths + lengths[partner], 0)
    best = int(sums.argmax())
    return (int(lengths[best]), int(lengths[partner[best]])) if sums[best] else None


def best_two_fit(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Bins of ``size`` for ``counts`` documents of each length, as (lengths in a bin,
    number of such bins).

    A bin takes the longest document left, then again and again the longest that
    fits.  Then its smallest document gives way to two unpacked ones, if they fill
    the gap that it leaves more tightly.  Equal bins are made at once, so the work
    depends on the number of different lengths, not of documents."""
    left = np.zeros(size + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    bins = []
    longest = size
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return bins
        inside, room = [], size
        now = left.copy()
        while room and len(fits := np.flatnonzero(now[:room + 1])):
            inside.append(int(fits[-1]))
            now[inside[-1]] -= 1
            room -= inside[-1]
        if room and len(inside) > 1:
            pair = _best_pair(now, room + inside[-1])
            if pair and sum(pair) > inside[-1]:
                inside[-1:] = pair
        times = min(left[length] // n for length, n in Counter(inside).items())
        for length in inside:
            left[length] -= times
        bins.append((tuple(inside), int(times)))


def pack(docs: DataFrame, size: int = 1024, folder: str | None = None) -> DataFrame:
    """Every document's token pieces with their place in a sequence: adds
    ``sequence_id`` and ``offset`` to the columns of ``token_pieces``.

    Only documents longer than ``size`` tokens are cut.  The driver sees one count
    per length (``size`` numbers at most) and plans bins for them; a piece finds
    its bin by its number among the pieces of its length.  Null texts count as
    empty: their piece is the end id alone.  Repeated rows are packed as often as
    they come; an empty table gives an empty result.  ``folder`` holds the
    tokenizer's files; by default TOKENIZER_DIR names it."""
    spark = docs.sparkSession
    pieces = token_pieces(docs, size, folder or os.environ["TOKENIZER_DIR"]).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    taken, first_sequence, slots = Counter(), 0, []
    for lengths, times in best_two_fit(counts, size):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], taken[length] + times, first_sequence, offset))
            taken[length] += times
            offset += length
        first_sequence += times
    plan = spark.createDataFrame(slots, "length long, first long, past long, sequence long, offset long")
    numbered = number_rows(pieces, "length", ["doc_id", "piece"], "nth")
    # The plan has some slots for each of at most `size` lengths.
    placed = numbered.join(F.broadcast(plan), "length").where("nth >= first AND nth < past")
    return placed.select(*pieces.columns, F.expr("sequence + nth - first").alias("sequence_id"), "offset")


def _fill(pieces: list[tuple], size: int) -> Iterator[list[tuple]]:
    """Sequences of pieces (document, start, ids), in the order of their first pieces."""
    waiting = defaultdict(deque)
    for nth, (_, _, ids) in enumerate(pieces):
        waiting[len(ids)].append(nth)
    bins = best_two_fit({length: len(found) for length, found in waiting.items()}, size)
    filled = [[waiting[length].popleft() for length in lengths] for lengths, times in bins for _ in range(times)]
    return ([pieces[nth] for nth in sequence] for sequence in sorted(filled))


def packed_sequences(docs: DataFrame, size: int = 1024, folder: str | None = None,
                     window_tokens: int = 1 << 24) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, ``tokens`` and
    ``documents`` (the ``doc_id`` and ``start`` of each piece, in order).

    Documents share sequences with those stored near them: a task packs its rows in
    windows of about ``window_tokens`` tokens.  So an order that mixes sources stays in
    effect, memory is bounded and no text is shuffled; each window may leave its last
    sequences part empty.  Odd rows are treated as by ``pack``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    kind = dict(docs.dtypes)["doc_id"]

    def batch(sequences: list[list[tuple]], doc_type: pa.DataType) -> pa.RecordBatch:
        tokens = [np.concatenate([ids for _, _, ids in s]).astype(np.int32) for s in sequences]
        members = [[{"doc_id": doc_id, "start": start} for doc_id, start, _ in s] for s in sequences]
        member = pa.struct([("doc_id", doc_type), ("start", pa.int64())])
        return pa.RecordBatch.from_arrays([pa.array(tokens, pa.list_(pa.int32())), pa.array(members, pa.list_(member))],
                                          ["tokens", "documents"])

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[tuple], pa.DataType]]:
        pieces, held, doc_type = [], 0, pa.null()
        for rows in batches:
            doc_type = rows.column(0).type
            for doc_id, text in zip(rows.column(0), rows.column(1)):
                ids, doc_id = token_ids(text.as_py(), folder), doc_id.as_py()
                pieces += [(doc_id, start, ids[start:start + n]) for start, n in piece_bounds(len(ids), size)]
                held += len(ids)
                if held >= window_tokens:
                    yield pieces, doc_type
                    pieces, held = [], 0
        if pieces:
            yield pieces, doc_type

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces, doc_type in windows(batches):
            sequences = _fill(pieces, size)
            while some := list(islice(sequences, 500)):
                yield batch(some, doc_type)

    return (docs.select("doc_id", "text")
            .mapInArrow(packed, f"tokens array<int>, documents array<struct<doc_id:{kind},start:long>>")
            .select(F.monotonically_increasing_id().alias("sequence_id"), "tokens", "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1024."""
    return pack(read_table(spark, tables_dir, "documents"), size=1024)
