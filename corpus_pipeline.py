"""Cleans a corpus and packs it into token sequences, stage by stage.

Every stage reads what the one before it kept.  Its result is written as Parquet and read again, so a lost
executor costs a stage at most.  All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm.decontamination import without_benchmark_passages
from hirelens.llm.exact_dedup import without_exact_copies
from hirelens.llm.language_id import keep_identified
from hirelens.llm.packing import pack_documents
from hirelens.llm.simhash_dedup import without_near_copies
from hirelens.llm.tokens import word_file
from hirelens.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a clear language."""
    return keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of linked fingerprints: 3-word shingles, up to 2 differing bits."""
    return without_near_copies(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold part of a benchmark item."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return pack_documents(docs, word_file())


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        out = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
