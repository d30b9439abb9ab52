"""Layer builds over a store: staging from raw, marts from staging.

Each table is replaced whole through ``Store.replace``; marts are
grain-checked on the written copy before they are published.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketfold.operators import marts as M
from marketfold.operators.quality import grain_summary
from marketfold.operators.staging import STAGING_BUILDS
from marketfold.plans.raw_load import read_table
from marketfold.plans.store import CheckFailed, Store

MART_KEYS = (
    ("fact_orders", ("order_id",)),
    ("fact_daily_orders", ("order_date",)),
    ("dim_date", ("date",)),
)

COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("n_rows", T.LongType(), False)]
)


def grain_check(table: str, key: tuple[str, ...]):
    """A check for ``Store.replace`` that fails on a NULL or repeated key."""

    def check(written: DataFrame) -> None:
        row = grain_summary(written, key, table).first()
        if not row["passes"]:
            raise CheckFailed(f"{table}: key {key} is not a grain", row.asDict())

    return check


def build_staging(store: Store, parallel: int = 4) -> list[tuple[str, int]]:
    """Rebuild the nine staging tables from the stored raw tables.

    The builds are independent, so up to ``parallel`` of them run as
    concurrent Spark jobs; each table is still replaced on its own, and a
    failed build leaves that table's previous version in place."""

    def build_one(spec):
        name, raw_name, build = spec
        _, n = store.replace_counted("staging", name, build(read_table(store, raw_name)))
        return name, n

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(build_one, STAGING_BUILDS))


def build_marts(store: Store) -> list[tuple[str, int]]:
    """Rebuild fact_orders, then fact_daily_orders from it, then dim_date.

    A mart whose key fails the grain check is not published, and the marts
    after it are not built."""
    stg = {name: store.read("staging", name) for name in ("stg_orders", "stg_items", "stg_payments", "stg_reviews")}
    builds = {
        "fact_orders": lambda: M.fact_orders(
            stg["stg_orders"], stg["stg_items"], stg["stg_payments"], stg["stg_reviews"]
        ),
        "fact_daily_orders": lambda: M.fact_daily_orders(store.read("mart", "fact_orders")),
        "dim_date": lambda: M.dim_date(store.read("mart", "fact_daily_orders")),
    }
    out = []
    for name, key in MART_KEYS:
        _, n = store.replace_counted("mart", name, builds[name](), check=grain_check(name, key))
        out.append((name, n))
    return out


def counts_frame(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, COUNT_SCHEMA)
