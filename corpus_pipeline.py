"""From raw documents to training sequences, one stage after another.

Every stage takes ``(spark, docs, base)`` with the rows its predecessor kept
and returns a DataFrame; all but the last return the columns of the
``documents`` table.  Between stages the rows are written as Parquet to shared
storage, so a lost executor never repeats an earlier stage.

Documents without a text or a known language, and those that fail the quality
rules, go; of repeated rows one stays; an empty table gives no sequences.  All
columns of the documents are carried along under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import jaccard_join, language_id, packing, quality_rules, suffix_index
from feedlens.llm.word_tokens import WORD_BPE, tokenizer_file
from feedlens.session import scratch_path, small_batches


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose language isn't recognised."""
    small_batches(spark)
    return language_id.documents_in_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.good_documents(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    small_batches(spark)
    return jaccard_join.one_per_component(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that stand in an earlier document, and count characters anew."""
    small_batches(spark)
    cut = suffix_index.cut_repeats(docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise and pack into training sequences."""
    small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file(WORD_BPE))


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("n-gram Jaccard join", one_of_similar),
    ("suffix-array dedup", no_repeated_passages),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the store's ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        folder = scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, base).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
