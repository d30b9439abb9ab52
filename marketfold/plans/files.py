"""Small file-system operations on the shared store, through Hadoop's
FileSystem API so that the same calls work on local disk, HDFS or an
object store connector. Only metadata passes through the Spark driver."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._root = jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root.getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def list_names(self, path: str) -> list[str]:
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(p))

    def touch(self, path: str, text: str = "") -> None:
        """Create a small file; creation fails if it already exists."""
        out = self._fs.create(self._path(path), False)
        try:
            if text:
                out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._path(src), self._path(dst)))

    def set_modified(self, path: str, millis: int) -> None:
        self._fs.setTimes(self._path(path), millis, -1)

    def delete_own(self, path: str) -> None:
        """Delete a folder this process created in the same run."""
        self._fs.delete(self._path(path), True)
