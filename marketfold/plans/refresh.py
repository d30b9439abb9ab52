"""End-to-end refresh of all layers, and reconciliation of a reload.

``refresh_all_layers`` marks each completed layer in the store, so a run
stopped between layers resumes at the first incomplete one: the raw files
are loaded once, while staging and marts are rebuilt whole each time they
run, which makes them safe to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold import schemas as K
from marketfold.plans import layers as L
from marketfold.plans.raw_load import LoadReport, load_all_raw, read_table
from marketfold.plans.store import Store

LAYER_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), False),
    ]
)

RAW_DONE, STAGING_DONE, MARTS_DONE = "raw_loaded", "staging_built", "marts_built"


def _raw_counts(store: Store) -> list[tuple[str, int]]:
    return [(t.name, read_table(store, t.name).count()) for t in K.RAW_TABLES]


def refresh_all_layers(store: Store, files: dict[str, DataFrame], stop_after: str | None = None) -> list[tuple]:
    """Load raw, build staging, build marts; skip layers already marked.

    Returns (layer, table_name, n_rows) rows. When the raw load fails only
    the raw rows are returned. ``stop_after`` ends the run after the named
    layer, as an interrupted run would."""
    rows: list[tuple] = []
    if store.is_marked(RAW_DONE):
        raw = _raw_counts(store)
    else:
        reports: list[LoadReport] = load_all_raw(store, files)
        raw = [(r.table_name, r.n_rows) for r in reports]
        if not all(r.loaded for r in reports):
            return [("raw", t, n) for t, n in raw]
        store.mark(RAW_DONE)
    rows += [("raw", t, n) for t, n in raw]
    if stop_after == "raw":
        return rows

    if store.is_marked(STAGING_DONE):
        staging = [(name, store.read("staging", name).count()) for name, _, _ in L.STAGING_BUILDS]
    else:
        staging = L.build_staging(store)
        store.mark(STAGING_DONE)
    rows += [("staging", t, n) for t, n in staging]
    if stop_after == "staging":
        return rows

    marts = L.build_marts(store)
    store.mark(MARTS_DONE)
    rows += [("mart", t, n) for t, n in marts]
    return rows


def layers_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LAYER_SCHEMA)


RECONCILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("file_rows", T.LongType(), False),
        T.StructField("stored_rows", T.LongType(), False),
        T.StructField("matches", T.BooleanType(), False),
    ]
)


def reconcile_row_counts(store: Store, files: dict[str, DataFrame]) -> DataFrame:
    """Empty the raw tables (generated ids restart), reload every file and
    compare each file's record count with its stored row count."""
    for t in K.RAW_TABLES:
        store.truncate(t.name)
    load_all_raw(store, files)
    spark = store.spark
    frames = []
    for t in K.RAW_TABLES:
        file_rows = files[t.name].agg(F.count(F.lit(1)).alias("file_rows"))
        stored = read_table(store, t.name).agg(F.count(F.lit(1)).alias("stored_rows"))
        frames.append(
            file_rows.unionByName(stored, allowMissingColumns=True)
            .agg(F.max("file_rows").alias("file_rows"), F.max("stored_rows").alias("stored_rows"))
            .select(F.lit(t.name).alias("table_name"), "file_rows", "stored_rows")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    rows = [(r.table_name, r.file_rows, r.stored_rows, r.file_rows == r.stored_rows) for r in out.collect()]
    return spark.createDataFrame(rows, RECONCILE_SCHEMA)
