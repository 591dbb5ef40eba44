"""From raw documents to training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)``; what it returns is written as
Parquet and read again as the next stage's documents. All but the last return
the columns of their input. Stages that drop documents leave all others as
they are; an empty table passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm import decontamination, languages, packing, secrets, simhash
from lotbook.llm.batches import FEWER_BYTES
from lotbook.llm.samples import held_out
from lotbook.sinks.scratch import materialize

ROW = "_row_key"
#: Bytes of documents that reach a Python worker at once, unless a single one has more.
BATCH_BYTES = 1 << 20


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _bound_batches(spark: SparkSession) -> None:
    """Keep batches small for the session's jobs, as workers and their buffers live on; a bound set by the user stays."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(BATCH_BYTES))


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents named by their id and text, so that rows repeating an id are judged apart."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rejected ones, as ``_keyed`` names them.

    The names are written first, so that Spark knows their size: while they are
    few it broadcasts them and no text is shuffled, else it joins by sorting.
    """
    rejected = materialize(rejected.select(F.col("doc_id").alias(ROW)).distinct(), "rejected")
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text")).join(rejected, ROW, "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language, those without a text or a letter in it, and fill in ``lang`` where it is missing."""
    _bound_batches(spark)
    vocabulary = _vocabulary("piece_bpe_32k.model")
    langs, chances = languages.learn(docs.where(~held_out()), vocabulary)
    if not langs:  # every text would be in an unknown language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = materialize(languages.identify(_keyed(docs), vocabulary, langs, chances), "languages")
    kept = _without(docs, found.where(F.col("lang_pred") == languages.UNKNOWN))
    unlabelled = docs.where("lang is null")
    if unlabelled.isEmpty():
        return kept
    guesses = materialize(found.select(F.col("doc_id").alias(ROW), F.col("lang_pred").alias("_guess")).distinct()
                          .join(unlabelled.select(F.xxhash64("doc_id", "text").alias(ROW)), ROW, "left_semi"), "guessed-languages")
    guessed = kept.withColumn(ROW, F.xxhash64("doc_id", "text")).join(guesses, ROW, "left")
    return guessed.withColumn("lang", F.coalesce("lang", "_guess")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, one without an id only if none has any.

    Rows are judged by their own text, also where they repeat an id. Of rows
    equal in id and text one stays.
    """
    _bound_batches(spark)
    groups = (simhash.near_duplicates(_keyed(docs)).groupBy(F.col("doc_id").alias(ROW), "component_id")
              .agg(F.count("*").alias("alike")))
    ids = docs.select(F.xxhash64("doc_id", "text").alias(ROW), "doc_id").distinct()
    rows = materialize(groups.join(ids, ROW), "group-rows")
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW, "alike")
    first = materialize(rows.groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{ROW}", "first.alike"),
                        "group-firsts")
    kept = _without(docs, rows.join(first, ROW, "left_anti").select(F.col(ROW).alias("doc_id")))
    repeated = first.where("alike > 1").select(ROW)
    if repeated.isEmpty():
        return kept
    again = kept.withColumn(ROW, F.xxhash64("doc_id", "text")).join(repeated, ROW, "left_semi")
    return _without(kept, repeated.withColumnRenamed(ROW, "doc_id")).union(again.dropDuplicates([ROW]).select(*docs.columns))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    _bound_batches(spark)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_leaks(_keyed(docs), benchmark))


def no_live_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials that look live; every document stays."""
    return secrets.redact(docs, secrets.find_secrets(docs))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its sequence and offset there."""
    _bound_batches(spark)
    return packing.pack(packing.token_pieces(docs, _vocabulary("word_bpe_49k.json"), text_bytes=FEWER_BYTES))


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("no_benchmark_items", no_benchmark_items),
    ("no_live_secrets", no_live_secrets),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
