"""Jobs over the corpus tables of one folder, each a thin layer over an operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.decontamination import find_leaks
from pantry.llm.languages import fit_languages, predict_languages
from pantry.llm.licences import find_licences
from pantry.llm.main_text import extract_main_text
from pantry.llm.near_duplicates import near_duplicates
from pantry.llm.neighbours import nearest_neighbours
from pantry.llm.packing import pack_documents
from pantry.llm.personal_data import KINDS as PERSONAL_KINDS, find_personal_data
from pantry.llm.quality import bucket, fit_quality, score_quality
from pantry.llm.secrets import KINDS as SECRET_KINDS, find_secrets
from pantry.llm.spans import count_kind, in_order, written

# Documents whose quality score is below this are rejected.
QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_vocabulary() -> str:
    """The word-end vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(documents, table(spark, folder, "labels"))
    return score_quality(documents, model, keep_text=False).select(
        "doc_id", (bucket("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), word_vocabulary())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict finds, and the places of all."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    strict = in_order(F.col("strict_spans"), PERSONAL_KINDS, kind_first=True)
    return found.select("doc_id", *(count_kind(F.col("strict_spans"), k).alias(f"n_{k}") for k in PERSONAL_KINDS),
                        F.sha2(written(strict), 256).alias("base_sha256"),
                        written(in_order(F.concat("strict_spans", "added_spans"), PERSONAL_KINDS, kind_first=True)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the fixed forms, and the places of all."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    strict = in_order(F.col("strict_spans"), SECRET_KINDS, kind_first=False)
    return found.select("doc_id", *(count_kind(F.col("strict_spans"), k).alias(f"n_{k}") for k in SECRET_KINDS[:3]),
                        F.sha2(written(strict), 256).alias("base_sha256"),
                        written(in_order(F.concat("strict_spans", "added_spans"), SECRET_KINDS, kind_first=False)).alias("spans"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of the other two thirds."""
    documents = table(spark, folder, "documents")
    model = fit_languages(documents.where(bucket("doc_id", 3) != 1))
    return predict_languages(documents.select("doc_id", "text"), model, keep_text=False).select(
        "doc_id", (bucket("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_share").alias("score"), "lang_mixture")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, keep_html=False).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licences(table(spark, folder, "documents"))
