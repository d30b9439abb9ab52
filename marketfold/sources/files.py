"""Reading the source files as they are delivered.

The source folder holds one Parquet file (or folder of parts) per source
entity, named after the entity. Reading is lazy: Spark prunes columns and
pushes filters into the scan when a job needs only part of a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketfold import schemas as K


def read_source(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    """One source file, e.g. ``read_source(spark, d, "shop_orders")``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{source}.parquet")


def read_raw_files(spark: SparkSession, source_dir: str, tables=None) -> dict[str, DataFrame]:
    """The source files keyed by raw table name (customers, orders, ...)."""
    wanted = tables or [t.name for t in K.RAW_TABLES]
    return {name: read_source(spark, source_dir, K.spec(name).source) for name in wanted}
