"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame; ``run``
writes each result as Parquet and hands the reread table to the next stage. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketfold.llm.benchmark_leaks import drop_leaks
from marketfold.llm.exact_duplicates import drop_exact_duplicates
from marketfold.llm.near_duplicates import drop_near_duplicates
from marketfold.llm.packing import pack_with_files
from marketfold.llm.quality import drop_low_quality
from marketfold.llm.saved import saved
from marketfold.sources.files import read_source


def accept_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, read_source(spark, source_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_near_duplicates(docs)


def leave_out_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_source(spark, source_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return pack_with_files(docs)


STAGES = [
    ("quality", accept_quality),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("benchmark", leave_out_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
