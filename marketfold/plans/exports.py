"""Keeping a stored table current with later exports of its source file.

An export holds rows as they are now: some are known and unchanged, some have a new
status or date, some are new. A merge compares it with the stored table row by row
and writes the result as the table's next version, together with what each row was
before and how it changed. The version is published only if the export fits the
table's types, required columns and key, so a failed merge leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketfold import schemas as K
from marketfold.functions.typing import BAD_PREFIX, MISSING_PREFIX, typed_with_flags
from marketfold.plans.layers import grain_check
from marketfold.plans.store import CheckFailed, Store

LAYER = "current"


def read_current(store: Store, spec: K.TableSchema) -> DataFrame:
    """The stored rows, without what is kept about the last merge."""
    if not store.has_table(LAYER, spec.name):
        return store.spark.createDataFrame([], spec.spark_schema())
    return store.read(LAYER, spec.name).select(*spec.column_names)


def merge_export(store: Store, spec: K.TableSchema, export: DataFrame) -> DataFrame:
    """Replace stored rows by the export's rows of the same key, and add new ones.

    Returns the table as stored, with two more columns: ``change`` is ``new``,
    ``changed`` if any column differs, else ``unchanged``, also for rows that the
    export lacks; ``previous`` is the whole row before the merge, null if new. Raises
    ``CheckFailed`` if a value doesn't fit its column, a required one is missing, or
    the export holds a key twice.
    """
    flagged = typed_with_flags(export, spec)
    flags = [f"{BAD_PREFIX}{c}" for c in spec.column_names] + [f"{MISSING_PREFIX}{c}" for c in spec.required]
    seen = Observation(f"merge_{spec.name}_{uuid.uuid4().hex[:8]}")
    sent = flagged.observe(seen, *[F.count_if(F.col(flag)).alias(flag) for flag in flags])
    row = F.struct(*spec.column_names)
    keys = list(spec.key)
    both = (
        read_current(store, spec)
        .select(*keys, row.alias("previous"))
        .join(sent.select(*keys, row.alias("sent")), keys, "full")
        .withColumn("now", F.coalesce("sent", "previous"))
    )
    change = F.when(F.col("previous").isNull(), "new").when(F.col("now").eqNullSafe(F.col("previous")), "unchanged")
    merged = both.select("now.*", change.otherwise("changed").alias("change"), "previous")
    only_one_per_key = grain_check(spec.name, spec.key)

    def check(written: DataFrame) -> None:
        problems = {flag: n for flag, n in seen.get.items() if n}
        if problems:
            raise CheckFailed(f"{spec.name}: the export breaks the table's types or lacks values", problems)
        only_one_per_key(written)

    return store.replace(LAYER, spec.name, merged, check=check)
