"""The raw layer: load source files into typed, checked raw tables.

A file is typed, flagged and written in one pass to a hidden batch folder of
the store, while ``DataFrame.observe`` counts type violations and missing
required values on the way. Key and reference checks then read only the key
columns of the written batch. The batch is published only when every check
passes; otherwise it is removed and nothing of the file becomes visible.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold import schemas as K
from marketfold.functions.typing import BAD_PREFIX, MISSING_PREFIX, typed_with_flags
from marketfold.operators.quality import orphan_count, primary_key_summary, repair_foreign_key, surrogate_key
from marketfold.plans.store import Store
from marketfold.sources.csv import read_csv
from marketfold.sources.files import read_raw_files

logger = logging.getLogger(__name__)

#: Why a file is rejected, by the start of the problem's name; the first counts.
REASONS = {
    "bad:": "type",
    "missing:": "missing value",
    "key:n_null": "missing value",
    "key:n_repeated": "repeated key",
    "key:n_stored": "stored key",
    "orphans:": "no parent",
}


@dataclass
class LoadReport:
    """What became of one file. ``n_records`` is None when it was not read."""

    table_name: str
    load_order: int
    n_rows: int = 0
    loaded: bool = False
    problems: dict = field(default_factory=dict)
    n_repaired: int = 0
    n_records: int | None = None

    @property
    def outcome(self) -> str:
        if self.loaded:
            return "loaded"
        return "rejected" if self.problems else "not run"

    @property
    def reason(self) -> str | None:
        return next((why for start, why in REASONS.items() if any(p.startswith(start) for p in self.problems)), None)

    def log(self) -> None:
        if self.problems:
            logger.warning("%s: file rejected (%s): %s", self.table_name, self.reason, self.problems)
        else:
            logger.info("%s: %s, %d rows written", self.table_name, self.outcome, self.n_rows)
        if self.loaded and self.n_repaired:
            logger.warning("%s: %d unknown categories set to NULL", self.table_name, self.n_repaired)


def declare_tables(store: Store) -> None:
    """Create the nine raw tables if absent; existing rows are kept."""
    for t in K.RAW_TABLES:
        store.declare(t.name)


def read_table(store: Store, name: str) -> DataFrame:
    c = K.spec(name)
    return store.read_raw(c.name, c.spark_schema())


def stored_max_id(store: Store, spec: K.TableSchema) -> int:
    stored = read_table(store, spec.name)
    value = stored.agg(F.max(spec.generated_id)).first()[0]
    return int(value or 0)


@dataclass
class StagedLoad:
    """A checked batch written but not yet published (``path`` is None
    when the batch failed its checks or was already loaded)."""

    report: LoadReport
    path: str | None


def stage_file(
    store: Store, spec: K.TableSchema, source: DataFrame, tag: str | None = None, rejected_dir: str | None = None
) -> StagedLoad:
    """Type, check and write one source file to a hidden batch folder.
    The batch is not visible until ``publish_staged``."""
    spark = store.spark
    order = K.RAW_TABLES.index(spec) + 1
    report = LoadReport(spec.name, order)
    flagged = typed_with_flags(source, spec)

    measures = [F.count(F.lit(1)).alias("n_rows")]
    measures += [F.count_if(F.col(BAD_PREFIX + c)).alias(f"bad:{c}") for c in spec.column_names]
    measures += [F.count_if(F.col(MISSING_PREFIX + c)).alias(f"missing:{c}") for c in spec.required]

    data = flagged
    if spec is K.PRODUCTS:
        data = repair_foreign_key(flagged, read_table(store, "categories"))
        measures.append(F.count_if(F.col("repaired")).alias("repaired"))
    out_cols = spec.column_names
    if spec.generated_id:
        data = surrogate_key(data, stored_max_id(store, spec), spec.generated_id)
        out_cols = [spec.generated_id] + out_cols

    if tag and store.has_batch(spec.name, tag):
        report.loaded = True
        return StagedLoad(report, None)
    seen = Observation(f"load_{spec.name}_{uuid.uuid4().hex[:8]}")
    path = store.new_batch_path(spec.name, tag)
    data.observe(seen, *measures).select(*out_cols).write.parquet(path)
    metrics = seen.get
    report.n_repaired = int(metrics.get("repaired", 0))
    report.n_records = int(metrics["n_rows"])
    problems = {k: int(v) for k, v in metrics.items() if k.startswith(("bad:", "missing:")) and v}

    if not problems:
        batch = spark.read.schema(spec.spark_schema()).parquet(path)
        problems.update(_key_problems(store, spec, batch))
    if problems:
        if rejected_dir:
            source.write.mode("overwrite").parquet(f"{rejected_dir}/{tag or uuid.uuid4().hex[:12]}")
        store.discard(path)
        report.problems = problems
        return StagedLoad(report, None)
    report.n_rows = report.n_records
    report.loaded = True
    return StagedLoad(report, path)


def publish_staged(store: Store, staged: StagedLoad) -> LoadReport:
    if staged.path is not None:
        store.publish(staged.path)
    staged.report.log()
    return staged.report


def withdraw_staged(store: Store, staged: StagedLoad) -> LoadReport:
    """Drop a staged batch because an earlier file of the run failed."""
    if staged.path is not None:
        store.discard(staged.path)
    return LoadReport(staged.report.table_name, staged.report.load_order)


def load_file(
    store: Store, spec: K.TableSchema, source: DataFrame, tag: str | None = None, rejected_dir: str | None = None
) -> LoadReport:
    """Type, check and append one source file to its raw table, whole or
    not at all. ``tag`` names the batch (a replayed tag is not loaded
    twice); a rejected batch is written to ``rejected_dir`` when given."""
    return publish_staged(store, stage_file(store, spec, source, tag, rejected_dir))


def _key_problems(store: Store, spec: K.TableSchema, batch: DataFrame) -> dict:
    """Key and reference violations of a written batch, computed by one
    Spark job: each check is a one-row aggregate, stacked as (check, count)
    rows and collected together."""
    checks: list[tuple[str, DataFrame]] = []
    if spec.key:
        summary = primary_key_summary(batch, spec.key, read_table(store, spec.name), spec.name)
        checks.append(("key", summary.select("n_null_keys", "n_repeated_keys", "n_stored_keys")))
    for fk in spec.foreign_keys:
        if spec is K.PRODUCTS:
            continue  # categories were repaired, so no orphan can remain
        parent = read_table(store, fk.parent)
        orphans = orphan_count(batch, fk.column, parent, fk.parent_column, probe_parent=True)
        checks.append((f"orphans:{fk.column}", orphans))
    if not checks:
        return {}
    stacked = [
        frame.select(
            F.explode(
                F.array(*[F.struct(F.lit(f"{label}:{c}").alias("k"), F.col(c).cast("long").alias("v")) for c in frame.columns])
            ).alias("e")
        ).select("e.k", "e.v")
        for label, frame in checks
    ]
    combined = stacked[0]
    for frame in stacked[1:]:
        combined = combined.unionByName(frame)
    return {r.k: int(r.v) for r in combined.collect() if r.v}


def load_levels() -> list[list[K.TableSchema]]:
    """The raw tables grouped by depth in the foreign-key graph: a table's
    level is one more than its deepest parent's. Tables of one level do not
    refer to each other."""
    depth: dict[str, int] = {}
    for t in K.RAW_TABLES:
        depth[t.name] = 1 + max((depth[fk.parent] for fk in t.foreign_keys), default=0)
    levels: dict[int, list[K.TableSchema]] = {}
    for t in K.RAW_TABLES:
        levels.setdefault(depth[t.name], []).append(t)
    return [levels[d] for d in sorted(levels)]


def load_all_raw(store: Store, files: dict[str, DataFrame], parallel: int = 4) -> list[LoadReport]:
    """Load the nine files parents first. The first rejected file stops the
    run: it and every later table report ``loaded`` false and 0 rows.

    Files of one level of the foreign-key graph are checked concurrently as
    separate Spark jobs; their batches are then published in load order, so
    a failure still withholds every later file."""
    declare_tables(store)
    reports: dict[str, LoadReport] = {}
    stopped = False
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for level in load_levels():
            present = [t for t in level if t.name in files]
            staged = {} if stopped else dict(
                zip([t.name for t in present], pool.map(lambda t: stage_file(store, t, files[t.name]), present))
            )
            for t in level:
                order = K.RAW_TABLES.index(t) + 1
                if t.name not in staged:
                    reports[t.name] = LoadReport(t.name, order)
                elif stopped:
                    reports[t.name] = withdraw_staged(store, staged[t.name])
                else:
                    reports[t.name] = publish_staged(store, staged[t.name])
                    stopped = not reports[t.name].loaded
    return [reports[t.name] for t in K.RAW_TABLES]


LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("load_order", T.IntegerType(), False),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("loaded", T.BooleanType(), False),
    ]
)


def reports_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    rows = [(r.table_name, r.load_order, r.n_rows, r.loaded) for r in reports]
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


OUTCOME_SCHEMA = (
    "run int, table_name string, load_order int, outcome string, reason string, "
    "n_records bigint, n_stored bigint, n_repaired bigint"
)


def outcomes_frame(spark: SparkSession, runs: list[list[LoadReport]]) -> DataFrame:
    """One row per run and raw table: what was stored, repaired or rejected."""
    rows = [
        (i, r.table_name, r.load_order, r.outcome, r.reason, r.n_records, r.n_rows, r.n_repaired if r.loaded else 0)
        for i, reports in enumerate(runs, start=1)
        for r in reports
    ]
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


def load_csv_sources(spark: SparkSession, csv_dir: str, store: Store) -> list[LoadReport]:
    """Load the nine source files from CSV: ``csv_dir`` holds a file or a
    folder of files named after each source."""
    return load_all_raw(store, {t.name: read_csv(spark, f"{csv_dir}/{t.source}", t.column_names) for t in K.RAW_TABLES})


def load_sources(spark: SparkSession, source_dir: str, store: Store, tables=None) -> list[LoadReport]:
    """Load the named source files (default: all nine) from ``source_dir``."""
    return load_all_raw(store, read_raw_files(spark, source_dir, tables))
