"""Preparation of a training corpus: from raw documents to packed sequences.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the input tables; it gives back documents, and the last stage sequences."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm import language, mixing, near_duplicates, packing, private_data
from feedlake.sources.tables import read_table, work_root


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language the model recognises; the rest go.  The model learns
    from the labelled documents of the input table."""
    model = language.train(read_table(spark, tables_dir, "documents"))
    return language.identify(docs, model).where("NOT rejected").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs, shingle_words=4, distance=4)


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data, and words that reveal it, replaced."""
    return private_data.sanitise(docs)


def in_target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the ``mix_time`` by which they are sorted to mix sources by the
    square root of their size.  It is a column, as stored files keep no order."""
    return mixing.with_mix_time(docs, mixing.target_shares(docs)).select(*docs.columns, "mix_time")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 1024, with the documents that they hold, in the mixed order."""
    return packing.packed_sequences(docs.orderBy("mix_time", "source"), size=1024)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("private_data", without_private_data),
    ("mixing", in_target_mix),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored before the
    next one starts."""
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
