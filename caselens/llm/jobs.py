"""Jobs over a folder of corpus tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm import (decontamination, html_text, licenses, line_dedup, mixing, near_dedup, quality, ranked_search,
                          secrets, substring_dedup, token_files, vector_search)
from caselens.llm.tables import read
from caselens.sources.workspace import new_location

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition, from ``folder`` or the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that documents with smaller ids hold are dropped; counts and digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", "kept_sha256")


def token_files_of(docs: DataFrame) -> DataFrame:
    """Encode documents to bit-packed token files and read them back per document."""
    path = new_location(docs.sparkSession, "tokens")
    token_files.write_tokens(docs, path, tokenizer_json())
    return token_files.read_documents(docs.sparkSession, path)


def tokenization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    return token_files_of(read(spark, data_dir, "documents"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take each document so that its domains meet their target weights."""
    return mixing.mixing_rates(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge(read(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of passwords, keys and other secrets in every document."""
    return secrets.find_secrets(read(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and their places."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def substring_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that stand more than once are removed; counts and digest of the rest."""
    kept = substring_dedup.drop_repeated_passages(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read(spark, data_dir, "pages"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best."""
    return ranked_search.best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=20)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 most similar vectors for every fiftieth one."""
    return vector_search.nearest_vectors(read(spark, data_dir, "embeddings"), every=50, k=5)
