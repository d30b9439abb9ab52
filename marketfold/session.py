"""Session-level settings the jobs rely on.

Stored tables and stream checkpoints live under the shared folder that the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must be
present; only a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as a URI or path."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="marketfold-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that Python
    workers can import it even where it is not installed."""
    import marketfold

    sc = spark.sparkContext
    if getattr(sc, "_marketfold_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(marketfold.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="marketfold-package-"), "marketfold-package.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    sc.addPyFile(archive)
    sc._marketfold_shipped = True
