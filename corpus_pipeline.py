"""Corpus preparation from raw documents to token files.

Each stage takes the documents that the stage before kept and is written out before the next
one starts, so a lost executor never repeats more than one stage.

Columns besides ``doc_id`` and ``text`` pass through, whatever their names. A null text is too
short to keep. Rows that share an id are one document and stay or go together. Rows without an
id are judged by their quality and mixed, but never compared. Empty tables give an empty result; an
empty benchmark or labels table rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caselens.llm import decontamination, jobs, mixing, near_dedup, quality
from caselens.llm.tables import read, staged


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.one_of_each_group(docs, words_each=3, max_bits=2)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read(spark, data_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their domains ask for."""
    return mixing.mixed(docs, read(spark, data_dir, "labels"))


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the documents, with each one's place, length and checksum."""
    return jobs.token_files_of(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
