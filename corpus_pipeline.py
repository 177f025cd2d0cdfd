"""Corpus preparation from raw documents to packed training sequences.

Every stage takes the documents that its predecessor left and returns them with
the same columns; the last returns pieces of token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from needledrop.llm.common import saved, table
from needledrop.llm.decontaminate import remove_benchmark_text
from needledrop.llm.packing import pack_documents, vocabulary_file
from needledrop.llm.quality import drop_low_quality
from needledrop.llm.simhash import drop_near_duplicates
from needledrop.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_toxic(docs, table(spark, base, "labels"))


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return remove_benchmark_text(docs, table(spark, base, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("toxicity", toxicity),
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table `documents` below `base`, each written before the next reads it."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base), name)
    return STAGES[-1][1](spark, docs, base)
