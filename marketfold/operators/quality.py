"""Data-quality checks that return their findings as DataFrames.

Every check is an aggregation that Spark partitions and combines map-side;
only the small per-table or per-column summary ever reaches the Spark driver.
Key checks group on the key first, so a key that repeats millions of times
is reduced to one row per partition before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfold import schemas as K
from marketfold.operators.joins import bounded
from marketfold.functions.typing import BAD_PREFIX, MISSING_PREFIX, typed, typed_with_flags


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def type_violation_counts(source: DataFrame, spec: K.TableSchema) -> DataFrame:
    """Per declared column, the non-missing values that do not fit its type."""
    flagged = typed_with_flags(source, spec)
    counts = flagged.agg(*[F.count_if(F.col(BAD_PREFIX + c.name)).alias(c.name) for c in spec.columns])
    return counts.unpivot([], spec.column_names, "column_name", "n_violations").select(
        F.lit(spec.name).alias("table_name"), "column_name", "n_violations"
    )


def check_types(files: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each source file: values that cannot be
    represented in the column's declared type."""
    frames = [type_violation_counts(files[t.name], t) for t in K.RAW_TABLES if t.name in files]
    return _union(frames).withColumn("passes", F.col("n_violations") == 0)


def missing_counts(source: DataFrame, spec: K.TableSchema) -> DataFrame:
    flagged = typed_with_flags(source, spec)
    counts = flagged.agg(*[F.count_if(F.col(MISSING_PREFIX + c)).alias(c) for c in spec.required])
    return counts.unpivot([], spec.required, "column_name", "n_missing").select(
        F.lit(spec.name).alias("table_name"), "column_name", "n_missing"
    )


def check_not_null(files: dict[str, DataFrame]) -> DataFrame:
    """One row per required column: NULLs and missing-value tokens."""
    frames = [missing_counts(files[t.name], t) for t in K.RAW_TABLES if t.name in files]
    return _union(frames).withColumn("passes", F.col("n_missing") == 0)


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def primary_key_summary(
    batch: DataFrame, key: tuple[str, ...], stored: DataFrame | None, table_name: str
) -> DataFrame:
    """n_rows, NULL keys, repeated keys and keys already stored, in one row."""
    keys = list(key)
    per_key = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    null_key = _any_null(keys)
    if stored is None:
        per_key = per_key.withColumn("_stored", F.lit(False))
    else:
        marks = stored_matches(stored, per_key.where(~_any_null(keys)).select(*keys), keys)
        per_key = per_key.join(marks.withColumn("_stored", F.lit(True)), keys, "left")
    out = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("_n"))), F.lit(0)).cast("long").alias("n_null_keys"),
        F.count_if(~null_key & (F.col("_n") > 1)).alias("n_repeated_keys"),
        F.count_if(~null_key & F.coalesce(F.col("_stored"), F.lit(False))).alias("n_stored_keys"),
    )
    return out.select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        "n_null_keys",
        "n_repeated_keys",
        "n_stored_keys",
        ((F.col("n_null_keys") == 0) & (F.col("n_repeated_keys") == 0) & (F.col("n_stored_keys") == 0)).alias(
            "passes"
        ),
    )


def stored_matches(stored: DataFrame, batch_keys: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct keys of ``batch_keys`` that ``stored`` already holds.

    A new batch is usually much smaller than the stored table: when its
    distinct keys pass the broadcast size check they are broadcast and the
    stored table is only scanned, never shuffled. Beyond the bound both
    sides are shuffled on the key."""
    stored_keys = stored.select(*keys)
    if stored_keys.isEmpty():
        return stored_keys
    probe = bounded(batch_keys.distinct())
    return stored_keys.join(probe, keys, "left_semi").distinct()


def check_primary_key(files: dict[str, DataFrame], stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per keyed source file: NULL keys, keys repeated within the
    file, and keys already present in the stored table."""
    stored = stored or {}
    frames = []
    for t in K.RAW_TABLES:
        if t.key and t.name in files:
            frames.append(primary_key_summary(typed(files[t.name], t), t.key, stored.get(t.name), t.name))
    return _union(frames)


def orphan_count(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, probe_parent: bool = False
) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent value.

    The child is first reduced to its distinct values with their row
    counts; only those probe the parent, so a value carried by a large share
    of the child rows costs one row in the join. With ``probe_parent`` (a
    new batch checked against a large stored parent table) the batch's
    distinct values are broadcast when they pass the size check, and the
    parent is only scanned against them, never shuffled.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_column).alias(column))
    known = stored_matches(parents, values.select(column), [column]) if probe_parent else parents
    return values.join(known, column, "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_orphans")
    )


def check_foreign_keys(children: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per declared foreign key with its orphan count. ``parents``
    defaults to the same files, as when a whole delivery is checked."""
    parents = parents or children
    frames = []
    for t, fk in K.all_foreign_keys():
        if t.name not in children or fk.parent not in parents:
            continue
        child = typed(children[t.name], t)
        parent_spec = K.spec(fk.parent)
        parent = typed(parents[fk.parent], parent_spec)
        frames.append(
            orphan_count(child, fk.column, parent, fk.parent_column).select(
                F.lit(t.name).alias("child_table"),
                F.lit(fk.column).alias("child_column"),
                F.lit(fk.parent).alias("parent_table"),
                F.lit(fk.parent_column).alias("parent_column"),
                "n_orphans",
            )
        )
    return _union(frames).withColumn("passes", F.col("n_orphans") == 0)


def repair_foreign_key(
    products: DataFrame, categories: DataFrame, column: str = "product_category_name", parent_column: str = "product_category_name"
) -> DataFrame:
    """Set references that the parent lacks to NULL, keeping every row.

    The parent's distinct keys are joined on the exact value, so case and
    spaces count. Adds ``original_category`` and a ``repaired`` flag.
    """
    names = categories.select(F.col(parent_column).alias("_parent_key")).distinct()
    joined = products.join(names, F.col(column) == F.col("_parent_key"), "left")
    kept = [F.col("_parent_key").alias(column) if c == column else F.col(c) for c in products.columns]
    return joined.select(
        *kept,
        F.col(column).alias("original_category"),
        (F.col(column).isNotNull() & F.col("_parent_key").isNull()).alias("repaired"),
    )


def grain_summary(df: DataFrame, key: tuple[str, ...], table_name: str) -> DataFrame:
    """NULL and repeated keys of a table whose key must be its grain."""
    keys = list(key)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    null_key = _any_null(keys)
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("_n"))), F.lit(0)).cast("long").alias("n_null_keys"),
        F.count_if(~null_key & (F.col("_n") > 1)).alias("n_repeated_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_column"),
        "n_rows",
        "n_null_keys",
        "n_repeated_keys",
        ((F.col("n_null_keys") == 0) & (F.col("n_repeated_keys") == 0)).alias("passes"),
    )


def surrogate_key(df: DataFrame, stored_max: Column | int = 0, name: str = "geolocation_id") -> DataFrame:
    """Prefix each row with a unique 64-bit id above ``stored_max``.

    Ids come from the partition index and the row's position in it, so no
    shuffle or single task is needed; they are unique but not dense.
    """
    base = stored_max if isinstance(stored_max, Column) else F.lit(int(stored_max))
    return df.select((F.monotonically_increasing_id() + base + F.lit(1)).alias(name), *df.columns)


# -- reference SQL (DuckDB, over the source files as views) --------------------
def _orphans_sql(child: str, child_file: str, column: str, parent: str, parent_file: str, parent_column: str) -> str:
    return (
        f"SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, "
        f"'{parent_column}' AS parent_column, count(*) AS n_orphans, count(*) = 0 AS passes "
        f"FROM {child_file} WHERE {column} IS NOT NULL "
        f"AND {column} NOT IN (SELECT {parent_column} FROM {parent_file} WHERE {parent_column} IS NOT NULL)"
    )


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    _orphans_sql(t.name, t.source, fk.column, fk.parent, K.spec(fk.parent).source, fk.parent_column)
    for t, fk in K.all_foreign_keys()
)


def _primary_key_sql(name: str, source: str, keys: tuple[str, ...]) -> str:
    cols = ", ".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return (
        f"SELECT '{name}' AS table_name, CAST(sum(n) AS BIGINT) AS n_rows, "
        f"CAST(coalesce(sum(n) FILTER (WHERE {any_null}), 0) AS BIGINT) AS n_null_keys, "
        f"count(*) FILTER (WHERE NOT ({any_null}) AND n > 1) AS n_repeated_keys, "
        f"CAST(0 AS BIGINT) AS n_stored_keys, "
        f"coalesce(sum(n) FILTER (WHERE {any_null}), 0) = 0 AND count(*) FILTER (WHERE NOT ({any_null}) AND n > 1) = 0 "
        f"AS passes FROM (SELECT {cols}, count(*) AS n FROM {source} GROUP BY {cols})"
    )


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(_primary_key_sql(t.name, t.source, t.key) for t in K.RAW_TABLES if t.key)
