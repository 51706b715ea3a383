"""Batch jobs over a folder of corpus tables: each takes (spark, folder) and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridledger.llm import byte_bpe, decontaminate, divergence, infilling, language_model, packing, quality, token_files, toxicity, warc
from gridledger.llm import near_duplicates as copies
from gridledger.llm.storage import read_table


def _vocabulary(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word pairs agree to at least 80 percent."""
    return copies.near_duplicates(read_table(spark, folder, "documents"), shingle_words=2, percent=80)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, by windows of ten words."""
    return decontaminate.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to deduplicated web archives and read back."""
    return warc.archived_pages(read_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_files_report(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Documents as bit-packed token ids on disk, read back."""
    return token_files.token_file_report(read_table(spark, folder, "documents"), vocabulary or _vocabulary("byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.encoding_digests(read_table(spark, folder, "documents"), vocabulary or _vocabulary("byte_bpe_multi_50k.tiktoken"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model of six sevenths of them."""
    return language_model.language_model_scores(read_table(spark, folder, "documents"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents rearranged for filling in the middle, and restored."""
    return infilling.rearranged_digests(read_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens."""
    return packing.packing_report(read_table(spark, folder, "documents"), vocabulary or _vocabulary("word_bpe_49k.json"))
