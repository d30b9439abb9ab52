"""A folder of Parquet tables with whole-batch appends and whole-table
replacement.

Layout under the store root::

    raw/<table>/b-<number>-<id>/      one accepted batch (append-only tables)
    raw/<table>/t-<number>-<id>       truncation mark: older batches are gone
    <layer>/<table>/v-<number>-<id>/  one version (replaced tables)
    _state/<name>                     progress marks of multi-step jobs

Numbers grow within a table's folder, so the order never depends on clocks.

A batch or version folder becomes visible only when it holds the
``_PUBLISHED`` mark, which is created after Spark has committed the write
and after the caller's checks pass. A failed write or a failed check leaves
no mark, so readers keep seeing the previous content: appends are all or
nothing, and a replaced table is always either the complete old or the
complete new version. One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold.plans.files import FileSystem
from marketfold.session import new_folder

PUBLISHED = "_PUBLISHED"


class CheckFailed(Exception):
    """A batch or a table failed its checks and was not published."""

    def __init__(self, message: str, details=None):
        super().__init__(message)
        self.details = details


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)
        self._made_here: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "store") -> Store:
        """An empty store in a new folder under the shared checkpoint dir."""
        return cls(spark, new_folder(spark, label))

    def _next_number(self, folder: str) -> str:
        """A number above all others in ``folder``, with a random id."""
        names = (n.split("-") for n in self.fs.list_names(folder))
        latest = max((int(n[1]) for n in names if n[0] in ("b", "t", "v")), default=0)
        return f"{latest + 1:020d}-{uuid.uuid4().hex[:8]}"

    # -- append-only raw tables ---------------------------------------------
    def raw_dir(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def declare(self, table: str) -> None:
        """Create the table's folder if absent; existing data is kept."""
        self.fs.mkdirs(self.raw_dir(table))

    def new_batch_path(self, table: str, tag: str | None = None) -> str:
        name = f"b-{self._next_number(self.raw_dir(table))}" + (f"-{tag}" if tag else "")
        path = f"{self.raw_dir(table)}/{name}"
        self._made_here.add(path)
        return path

    def has_batch(self, table: str, tag: str) -> bool:
        """Whether a published, live batch carries exactly ``tag``."""
        # Names are b-<number>-<id>-<tag>; only the tag may hold further dashes.
        names = (p.rsplit("/", 1)[-1].split("-", 3) for p in self.live_batches(table))
        return any(parts[3:] == [tag] for parts in names)

    def live_batches(self, table: str) -> list[str]:
        names = self.fs.list_names(self.raw_dir(table))
        cut = max((n[2:] for n in names if n.startswith("t-")), default="")
        out = []
        for n in names:
            if n.startswith("b-") and n[2:] > cut:
                path = f"{self.raw_dir(table)}/{n}"
                if self.fs.exists(f"{path}/{PUBLISHED}"):
                    out.append(path)
        return out

    def read_raw(self, table: str, schema: T.StructType) -> DataFrame:
        paths = self.live_batches(table)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def truncate(self, table: str) -> None:
        """Empty a raw table: batches published before now stop counting."""
        self.declare(table)
        self.fs.touch(f"{self.raw_dir(table)}/t-{self._next_number(self.raw_dir(table))}")

    # -- publishing ---------------------------------------------------------
    def publish(self, path: str) -> None:
        self.fs.touch(f"{path}/{PUBLISHED}")

    def discard(self, path: str) -> None:
        """Remove an unpublished folder written by this store object."""
        if path in self._made_here and not self.fs.exists(f"{path}/{PUBLISHED}"):
            self.fs.delete_own(path)
            self._made_here.discard(path)

    # -- replaced tables ----------------------------------------------------
    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def current_version(self, layer: str, table: str) -> str | None:
        base = self.table_dir(layer, table)
        for name in reversed(self.fs.list_names(base)):
            if name.startswith("v-") and self.fs.exists(f"{base}/{name}/{PUBLISHED}"):
                return f"{base}/{name}"
        return None

    def has_table(self, layer: str, table: str) -> bool:
        return self.current_version(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.current_version(layer, table)
        if path is None:
            raise KeyError(f"{layer}/{table} has no published version")
        return self.spark.read.parquet(path)

    def replace(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Make ``df`` the table's content. The rows are written to a new
        version folder, read back and checked there; only then is the
        version published. On any failure the previous version stays."""
        return self.replace_counted(layer, table, df, check)[0]

    def replace_counted(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
    ) -> tuple[DataFrame, int]:
        """``replace``, also returning the number of rows written, which is
        observed during the write rather than counted afterwards."""
        folder = self.table_dir(layer, table)
        path = f"{folder}/v-{self._next_number(folder)}"
        self._made_here.add(path)
        seen = Observation(f"rows_{table}_{uuid.uuid4().hex[:8]}")
        try:
            df.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(path)
            written = self.spark.read.parquet(path)
            if check is not None:
                check(written)
        except BaseException:
            self.discard(path)
            raise
        self.publish(path)
        return written, int(seen.get["n"])

    # -- progress marks -----------------------------------------------------
    def mark(self, name: str) -> None:
        path = f"{self.root}/_state/{name}"
        if not self.fs.exists(path):
            self.fs.touch(path)

    def is_marked(self, name: str) -> bool:
        return self.fs.exists(f"{self.root}/_state/{name}")
