"""Exact duplicates: texts that are equal apart from the case of A-Z."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.sources.files import read_source


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. For text made of single-byte characters
    alone, the built-in ``lower`` does just that, and faster."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group equal texts and name the row of each group that stays.

    Texts are placed by a 128-bit hash of their content and grouped, below that
    hash, by their bytes, so a hash collision cannot merge two texts. Equal
    texts already collapse where they are read, before anything is shuffled,
    however many copies there are. Each document then looks up its group.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text. A null text counts as empty. A row without a
    ``doc_id`` always stays, as do rows that repeat the kept id. Other columns of
    ``docs`` play no part.
    """
    texts = docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("norm"))
    hashed = texts.select("doc_id", "norm", F.sha2("norm", 256).alias("text_sha256"))
    content_hash = F.unhex(F.substring("text_sha256", 1, 32))
    groups = (
        hashed.groupBy(content_hash.alias("content_hash"), "norm")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True))
    return (
        hashed.select("doc_id", "text_sha256")
        .join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all columns. Rows are
    told apart by ``doc_id`` and text: where an id repeats with another text, only its
    copies go. Rows that repeat both stay together."""
    dropped = exact_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_id"), "text_sha256")
    own_hash = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    return docs.join(dropped, (F.col("doc_id") == F.col("_id")) & (own_hash == F.col("text_sha256")), "left_anti")


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_source(spark, source_dir, "documents"))
