"""The operators applied to whole input folders, each ``f(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import decontamination, exact, filter_audit, language_id, language_model, lines, packing, secrets, simhash, substrings, toxicity, vector_codes, warc
from .frames import read_table

SEQUENCE_VOCABULARY, SECRET_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.tiktoken"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 50 words that an earlier one has."""
    return substrings.without_repeated_passages(read_table(spark, folder, "documents")).drop("kept_text")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and random strings in every document."""
    return secrets.secret_spans(read_table(spark, folder, "documents"), tokenizer_path(SECRET_VOCABULARY))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as an archive record, written, read back and reassembled."""
    return warc.archived_pages(read_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled ones."""
    return toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training sequences of at most 2048."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path(SEQUENCE_VOCABULARY))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents with the line that stays for it."""
    return lines.line_classes(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items."""
    return decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    return simhash.fingerprint_components(read_table(spark, folder, "documents"))


def language_model_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model of the training documents."""
    return language_model.language_model_scores(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from those with a known one."""
    return language_id.languages(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each language's documents, in every order."""
    return filter_audit.filter_audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its squared distance."""
    return vector_codes.vector_codes(read_table(spark, folder, "embeddings"))
