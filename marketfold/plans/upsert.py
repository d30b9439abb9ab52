"""Incremental maintenance of the order fact, the daily series and the calendar.

New order data arrives in batches of orders, lines, payments and reviews. A merge
adds one part to each table that it changes:

* the batch's rows that are new or differ from the stored row of their key. Of a
  key's rows the one received last counts, also within a batch: an order sent as
  shipped and again as delivered is delivered;
* the fact rows of exactly the orders that these rows belong to.
  A child row whose order has not arrived waits, and takes effect once it does;
* the daily rows of the dates that these orders are on, or were on before;
* the calendar, when the date range has grown.

All parts become visible with a single mark, so a merge that fails anywhere leaves
all tables as they were. Earlier parts are never touched: a reader takes the newest
row of each key. ``_gone`` marks an order that left a date, or a date without orders.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold import schemas as K
from marketfold.functions.typing import BAD_PREFIX, MISSING_PREFIX, typed_with_flags
from marketfold.operators import marts as M
from marketfold.operators import staging as S
from marketfold.plans.store import CheckFailed, Store

FACT_TABLES = ("orders", "items", "payments", "reviews")
MERGES = "order_merges"
VERSION = [T.StructField("_gone", T.BooleanType()), T.StructField("merge", T.StringType())]


@dataclass
class MergeReport:
    n_new_rows: dict
    n_dates: int = 0
    dates: list = field(default_factory=list)


class OrderMartUpdater:
    """Keeps fact_orders, fact_daily_orders and dim_date of a store equal to
    a full rebuild over every batch merged so far."""

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark
        store.declare(MERGES)
        raw = {t: self.spark.createDataFrame([], K.spec(t).spark_schema()) for t in FACT_TABLES}
        fact = _fact(raw)
        self._schemas = {t: df.schema for t, df in raw.items()}
        self._schemas |= {"fact_orders": fact.schema, "fact_daily_orders": M.fact_daily_orders(fact).schema}
        self._keys = {t: list(K.spec(t).key) for t in FACT_TABLES}
        self._keys |= {"fact_orders": ["order_date", "order_id"], "fact_daily_orders": ["order_date"]}

    # -- reading -------------------------------------------------------------
    def _folder(self, table: str) -> str:
        return f"{self.store.root}/order_marts/{table}"

    def _part(self, table: str, merge: str) -> str:
        return f"{self._folder(table)}/merge={merge}"

    def _merges(self, table: str) -> list[str]:
        """The published merges that changed a table, oldest first."""
        names = [path.rsplit("/", 1)[-1] for path in self.store.live_batches(MERGES)]
        stored = set(self.store.fs.list_names(self._folder(table)))
        return [name for name in names if f"merge={name}" in stored]

    def _versions(self, table: str, merge: str | None = None) -> DataFrame:
        """All stored rows of a table, superseded ones included, and those of a
        ``merge`` that is not published yet."""
        merges = self._merges(table)
        if merge and self.store.fs.exists(self._part(table, merge)):
            merges.append(merge)
        schema = T.StructType([*self._schemas[table].fields, *VERSION])
        if not merges:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._folder(table))
        return reader.parquet(*[self._part(table, m) for m in merges])

    def _written(self, table: str, merge: str) -> DataFrame:
        return self._versions(table, merge).where(F.col("merge") == merge)

    def _newest(self, table: str, versions: DataFrame) -> DataFrame:
        """The current row of each key."""
        keys, columns = self._keys[table], self._schemas[table].names
        others = [c for c in columns if c not in keys]
        best = versions.groupBy(*keys).agg(F.max_by(F.struct(*others, "_gone"), "merge").alias("_row"))
        return best.where(~F.coalesce("_row._gone", F.lit(False))).select(*keys, "_row.*").select(*columns)

    def read_fact_orders(self) -> DataFrame:
        return self._newest("fact_orders", self._versions("fact_orders"))

    def read_fact_daily_orders(self) -> DataFrame:
        return self._newest("fact_daily_orders", self._versions("fact_daily_orders"))

    def read_dim_date(self) -> DataFrame:
        merges = self._merges("dim_date")
        if merges:
            return self.spark.read.parquet(self._part("dim_date", merges[-1]))
        return M.dim_date(self.read_fact_daily_orders())

    # -- merging -------------------------------------------------------------
    def merge(self, batch: dict[str, DataFrame]) -> MergeReport:
        """Merge a batch, given by table name, into all tables or none.

        Raises ``CheckFailed`` if a value doesn't fit its column or a required one is
        missing."""
        mark = self.store.new_batch_path(MERGES)
        merge = mark.rsplit("/", 1)[-1]
        published = False
        try:
            report = MergeReport({t: self._write_new_rows(merge, t, batch[t]) for t in FACT_TABLES if t in batch})
            if any(report.n_new_rows.values()):
                report.dates = self._write_facts(merge, [t for t, n in report.n_new_rows.items() if n])
                report.n_dates = len(report.dates)
                self._write_days(merge, report.dates)
                self.store.publish(mark)
                published = True
        finally:
            if not published:
                for table in [*self._schemas, "dim_date"]:
                    self.store.fs.delete_own(self._part(table, merge))
        return report

    def _write_new_rows(self, merge: str, table: str, rows: DataFrame) -> int:
        spec, keys = K.spec(table), self._keys[table]
        flags = [f"{BAD_PREFIX}{c}" for c in spec.column_names] + [f"{MISSING_PREFIX}{c}" for c in spec.required]
        seen = Observation(f"merge_{table}_{uuid.uuid4().hex[:8]}")
        checked = typed_with_flags(rows, spec).observe(seen, *[F.count_if(F.col(flag)).alias(flag) for flag in flags])
        row = F.struct(*[c for c in spec.column_names if c not in keys])
        sent = (
            checked.withColumn("_place", F.monotonically_increasing_id())
            .groupBy(*keys)
            .agg(F.max_by(row, "_place").alias("_sent"))
        )
        stored = self._newest(table, self._versions(table)).select(*keys, row.alias("_stored"))
        fresh = sent.join(stored, keys, "left").where(~F.col("_sent").eqNullSafe(F.col("_stored")))
        fresh.select(*keys, "_sent.*", F.lit(False).alias("_gone")).write.parquet(self._part(table, merge))
        problems = {flag: n for flag, n in seen.get.items() if n}
        if problems:
            raise CheckFailed(f"{table}: the batch breaks the table's types or lacks values", problems)
        return self._written(table, merge).count()

    def _write_facts(self, merge: str, changed: list[str]) -> list:
        """Write the fact rows of the orders that ``changed`` tables name in this merge,
        and return the dates that gained, lost or changed an order."""
        new = [self._written(t, merge).select("order_id") for t in changed]
        named = new[0]
        for ids in new[1:]:
            named = named.union(ids)
        named = named.distinct()
        rows = {t: self._newest(t, self._versions(t, merge).join(named, "order_id", "left_semi")) for t in FACT_TABLES}
        now = _fact(rows).withColumn("_gone", F.lit(False))
        dated = S.stg_orders(rows["orders"]).select("order_id", F.col("order_date").alias("_date"))
        stored = self._versions("fact_orders").join(named, "order_id", "left_semi")
        before = self._newest("fact_orders", stored).select("order_id", "order_date")
        left = before.join(dated, "order_id", "left").where("order_date is distinct from _date")
        left = left.select("order_id", "order_date", F.lit(True).alias("_gone"))
        # Kept while it is written: ranges are first found from all rows, then filled.
        rows = now.unionByName(left, allowMissingColumns=True).persist()
        try:
            # In order of date, so that later reads of a few dates skip the other files.
            ranges = rows.repartitionByRange("order_date", "order_id")
            ranges.sortWithinPartitions("order_date").write.parquet(self._part("fact_orders", merge))
        finally:
            rows.unpersist()
        # As many as the calendar has at most.
        return sorted(r[0] for r in self._written("fact_orders", merge).select("order_date").distinct().collect())

    def _write_days(self, merge: str, dates: list) -> None:
        """Recompute these dates from their orders, and widen the calendar."""
        touched = self.spark.createDataFrame([(d,) for d in dates], "order_date date")
        orders = self._newest("fact_orders", self._versions("fact_orders", merge).where(F.col("order_date").isin(dates)))
        days = M.fact_daily_orders(orders).withColumn("_gone", F.lit(False))
        days = touched.join(days, "order_date", "left").withColumn("_gone", F.coalesce("_gone", F.lit(True)))
        days.write.parquet(self._part("fact_daily_orders", merge))
        daily = self._newest("fact_daily_orders", self._versions("fact_daily_orders", merge))
        bounds = F.min("order_date").alias("lo"), F.max("order_date").alias("hi")
        if daily.agg(*bounds).first() != self.read_fact_daily_orders().agg(*bounds).first():
            M.dim_date(daily).write.parquet(self._part("dim_date", merge))


def _fact(rows: dict[str, DataFrame]) -> DataFrame:
    """The order fact over raw rows."""
    return M.fact_orders(
        S.stg_orders(rows["orders"]), S.stg_items(rows["items"]), S.stg_payments(rows["payments"]), S.stg_reviews(rows["reviews"])
    )
