"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written and read again before the next one. All but the last return documents
with all their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import decontamination, exact_dedup, language, packing, similarity_join
from tarmac.llm.tables import benchmark, documents, saved, tokenizer_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in which no language can be told."""
    return language.in_known_language(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of equal texts."""
    return exact_dedup.without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity_join.one_of_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark."""
    return decontamination.without_benchmark(docs, benchmark(spark, data_dir))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return packing.packed_documents(docs, os.path.join(tokenizer_dir(), packing.VOCABULARY))


STAGES = [
    ("known language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
