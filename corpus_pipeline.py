"""Prepare a text corpus for training: from raw documents to packed sequences.

Run it from Spark with ``run(spark, folder)``, where the folder holds the tables
documents, labels and benchmark, and TOKENIZER_DIR names the vocabulary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.batches import unwrapped, wrapped
from pantry.llm.decontamination import find_leaks
from pantry.llm.near_duplicates import near_duplicates
from pantry.llm.packing import pack_documents
from pantry.llm.personal_data import redact
from pantry.llm.quality import fit_quality, score_quality
from pantry.llm.queries import QUALITY_THRESHOLD, table, word_vocabulary
from pantry.session import scratch_path, workspace

# Column with a key of each row's own: ids may be null, or repeated with equal or other texts.
ROW = "row_key"


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The wrapped docs with a key for every row, written to the shared workspace so that each row keeps its key."""
    path = scratch_path(spark, "corpus", "rows")
    wrapped(docs).withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the folder's labels, rejects.

    Null and empty texts are scored like any other; equal texts share their fate.
    """
    scored = score_quality(wrapped(docs), fit_quality(docs, table(spark, sf_dir, "labels")))
    return scored.where(F.col("quality_score") >= QUALITY_THRESHOLD).select(*unwrapped(docs.columns))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep one row, that with the smallest id; rows without an id come last."""
    rows = with_row_keys(spark, docs)
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    members = groups.join(rows.select(ROW, "kept.doc_id"), ROW).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col(f"first.{ROW}").alias(ROW))
    copies = members.join(kept, ROW, "left_anti").select(ROW)
    return rows.join(copies, ROW, "left_anti").select(*unwrapped(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text holds a benchmark item."""
    rows = with_row_keys(spark, docs)
    leaks = find_leaks(rows.select(F.col(ROW).alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(*unwrapped(docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; the stated text length follows the new text."""
    redacted = redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in sequences of fixed length; null texts count as empty, repeated rows each."""
    return pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written to the shared workspace and read again."""
    folder = f"{workspace(spark)}/corpus/{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
