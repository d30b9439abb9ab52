"""Headered CSV files, read as text or as typed rows.

Fields may be quoted, hold the delimiter, doubled quotes, and line breaks
(LF or CR LF) inside quotes, so files are parsed in multi-line mode with
``"`` as both quote and escape character. Each file's columns are bound by
its own header, so files may order them differently. Values are read as text,
with missing-value tokens as NULL and whitespace as it is; ``read_typed_csv``
then types them by the rules of ``functions.typing`` and fails on text that its
column cannot hold. Text never turns into NULL unnoticed.

A multi-line CSV file cannot be split between tasks, so large inputs should
arrive as many files: each file is one task and they are read in parallel.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold import schemas as K
from marketfold.functions.text import null_if_missing
from marketfold.functions.typing import type_column

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, paths: str | list[str], columns: list[str]) -> DataFrame:
    """The named columns of headered CSV files as text; see the module notes.

    Files with the same header are read by one scan. A file that lacks one of
    the columns, or a record with too few or too many fields, is an error.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    files = [unquote(f) for f in spark.read.format("text").load(paths).inputFiles()]
    with ThreadPoolExecutor(8) as pool:
        headers = list(pool.map(lambda file: tuple(reader.csv(file).columns), files))
    scans = []
    for header in sorted(set(headers) - {()}):
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        same = [file for file, own in zip(files, headers, strict=True) if own == header]
        scan = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(same)
        scans.append(scan.select(*[null_if_missing(F.col(f"`{name}`")).alias(name) for name in columns]))
    if not scans:
        raise ValueError(f"no CSV header found in {paths}")
    return reduce(DataFrame.unionByName, scans)


def read_typed_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """CSV records as rows of ``schema``; unreadable text is an error."""
    kinds = {data_type: kind for kind, data_type in K.SPARK_TYPES.items() if kind != K.CHAR2}
    text = read_csv(spark, paths, schema.fieldNames())
    columns = []
    for field in schema.fields:
        column = type_column(text, field.name, kinds[field.dataType])
        unreadable = F.raise_error(F.concat(F.lit(f"unreadable {field.name}: "), F.col(field.name)))
        columns.append(F.when(column.violation, unreadable).otherwise(column.value).alias(field.name))
    return text.select(*columns)


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV that ``read_typed_csv`` reads back unchanged."""
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)
