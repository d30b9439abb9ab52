"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketfold.session import new_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat
    its work nor depend on the executors that did it."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
