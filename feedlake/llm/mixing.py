"""Interleaving of sources so that every stretch of the data has the target mix.

Each source is a periodic task.  With a share a of the places, its row n is released at
place (n - 1/2) / a and due by place (n + 1/2) / a, and the row that is due first comes
first.  Between two tasks this needs no simulation: a row's place is its own number plus
that of the other task's rows due before it, and none comes before its release.  So
sources are split into two classes, these again, and so on; at every split both sides
take turns like that, each with the sum of its members' shares."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.common import number_rows, small_side
from feedlake.sources.tables import read_table

#: Splits that can part two sources: enough for shares down to a billionth of a thousandth.
LEVELS = 40
NEW = ("mixed_source", "share", "mix_time", "slot", "position")


def _source() -> Column:
    return F.coalesce("source", F.lit(""))


def target_shares(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """``mixed_source`` and ``share`` of every source, in proportion to a power of its
    documents: small sources get more weight than they have rows.  Rows without a
    source form one, with an empty name."""
    return docs.groupBy(_source().alias("mixed_source")).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("share"))


def running_total(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before each one in ``order``.  Tasks
    add up their own range of rows; the driver sees one number for each."""
    ranged = df.repartitionByRange(*order).withColumn("_chunk", F.spark_partition_id()).checkpoint()
    sums = sorted(map(tuple, ranged.groupBy("_chunk").agg(F.sum(value)).collect()))
    kind = dict(df.dtypes)[value]
    starts = zip((chunk for chunk, _ in sums), accumulate((n for _, n in sums), initial=0.0 if kind == "double" else 0))
    shift = F.broadcast(df.sparkSession.createDataFrame(list(starts), f"_chunk int, _start {kind}"))
    earlier = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_inside", F.coalesce(F.sum(value).over(earlier), F.lit(0))).join(shift, "_chunk")
            .withColumn(out, F.col("_start") + F.col("_inside")).drop("_chunk", "_start", "_inside"))


def _turns(sources: DataFrame) -> DataFrame:
    """``sources`` (``mixed_source``, ``share``, ``rows``) with ``turns``: the splits on each one's
    way from its own rows up to the whole mix, as its side and that side's part of the places.

    Sources lie side by side on a line, as long as their shares, and are split where the line
    is halved.  They come in the order in which they run out, so those that have are
    whole classes but for a few, and the others keep to their shares."""
    placed = running_total(sources.withColumn("until", F.col("rows") / F.col("share")), ["until", "mixed_source"], "share", "before")
    whole = float(sources.agg(F.sum("share")).first()[0] or 1)
    middle = F.least((F.col("before") + F.col("share") / 2) / whole, F.lit(1 - 2.0 ** -LEVELS))
    nodes = placed.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).withColumn(
        "node", F.floor(middle * F.pow(F.lit(2.0), F.col("level"))))
    weights = nodes.groupBy("level", "node").agg(F.sum("share").alias("weight"), F.count(F.lit(1)).alias("members")).checkpoint()
    above = weights.select((F.col("level") + 1).alias("level"), F.col("node").alias("parent"),
                           F.col("weight").alias("all_weight"), F.col("members").alias("all_members"))
    sides = (weights.withColumn("parent", F.floor(F.col("node") / 2)).join(above, ["level", "parent"])
             .where("members < all_members")
             .select("level", "node", (F.col("node") % 2 == 1).alias("second"), (F.col("weight") / F.col("all_weight")).alias("part")))
    turns = (nodes.select("mixed_source", "level", "node").join(sides, ["level", "node"]).groupBy("mixed_source")
             .agg(F.sort_array(F.collect_list(F.struct("level", "second", "part")), asc=False).alias("turns")))
    return (sources.join(turns, "mixed_source", "left")
            .withColumn("turns", F.coalesce("turns", F.array().cast("array<struct<level:int,second:boolean,part:double>>"))))


def with_mix_time(docs: DataFrame, shares: DataFrame, other_share: float = 1.0) -> DataFrame:
    """``docs`` with ``mixed_source``, ``share`` and ``mix_time``, by which they are mixed
    when sorted.

    ``mix_time`` is a row's place in a mix that goes on for ever; where a source runs out its
    places stay empty, and the others go on by their shares.  All rows stay: each source
    that ``shares`` lacks has ``other_share``."""
    found = docs.groupBy(_source().alias("mixed_source")).agg(F.count(F.lit(1)).alias("rows"))
    shared = (found.join(shares.select("mixed_source", "share"), "mixed_source", "left")
              .withColumn("share", F.coalesce(F.col("share").cast("double"), F.lit(other_share))).checkpoint())
    turns = _turns(shared).select("mixed_source", "share", "turns").checkpoint()

    def place(nth: Column, turn: Column) -> Column:
        """Rows due at the same moment: the first side's comes first."""
        due = (nth + 0.5) / turn["part"]
        return F.when(turn["second"], F.floor(due)).otherwise(F.ceil(due) - 1)

    kept = [c for c in docs.columns if c not in NEW]
    packed = docs.select(F.struct(*kept).alias("doc"), "doc_id", _source().alias("mixed_source"))
    return (number_rows(packed, "mixed_source", ["doc_id"], "nth").join(small_side(turns), "mixed_source")
            .select(*(F.col("doc")[c].alias(c) for c in kept), "mixed_source", "share",
                    F.aggregate("turns", F.col("nth"), place).alias("mix_time")))


def mix(docs: DataFrame, shares: DataFrame, block_rows: int = 16, other_share: float = 1.0) -> DataFrame:
    """``docs`` with ``mixed_source``, ``share``, ``position`` (from 0, without gaps) and
    ``slot``, the number of its block of ``block_rows`` positions.

    Ordered by ``position``, every prefix has each source within a block of its share, until a
    source runs out.  An empty table gives an empty result; columns of these names are
    replaced."""
    kept = [c for c in docs.columns if c not in NEW]
    timed = with_mix_time(docs, shares, other_share)
    packed = timed.select(F.struct(*kept).alias("doc"), "mixed_source", "share", "mix_time", F.lit(1).cast("long").alias("one"))
    return running_total(packed, ["mix_time", "mixed_source"], "one", "position").select(
        *(F.col("doc")[c].alias(c) for c in kept), "mixed_source", "share",
        F.floor(F.col("position") / block_rows).alias("slot"), "position")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every document in a mix by the square root of source sizes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mix(docs, target_shares(docs)).select("doc_id", "source", "mixed_source", "share", "slot", "position")
