"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage takes all documents that the one before it kept. Its result is written as Parquet and
read again, so a stage starts from a table and not from the plans before it. Documents without an id
can't be named by a verdict, so no stage drops them. Null texts count as empty, and an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import near_duplicates, packing, quality, repeated_passages, toxicity
from riskweave.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose toxicity score is below the limit; learns from the labels beside the documents."""
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~toxicity.held_out())
    scored = toxicity.fit_and_score(docs, labels)
    return docs.join(scored.where(F.col("score") >= toxicity.TOXIC_FROM).select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def drop_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rejected = quality.judge_quality(docs).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates, and one of equal rows."""
    repeated = near_duplicates.find_near_duplicates(docs).where("not kept").select("doc_id")
    kept = docs.join(repeated, "doc_id", "left_anti").select(*COLUMNS)
    twice = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return kept if twice.isEmpty() else kept.dropDuplicates()


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without passages that an earlier one has; those left without words go.

    Documents without an id have no place in that order and stay as they are.
    """
    known = docs.where("doc_id is not null")
    cut = repeated_passages.remove_repeated_passages(known, ("lang", "source")).where("n_removed < n_words or n_words = 0")
    texts = cut.withColumn("n_chars", F.length("text"))
    return texts.select(*COLUMNS).unionByName(docs.where("doc_id is null").select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' tokens, packed into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the documents under ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
