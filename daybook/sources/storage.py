"""Small files and renames on the cluster's shared storage, through Hadoop's file system.

Only names and short texts pass through here; table data is read and written
by Spark.  Any storage that Spark reads and writes will do.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Storage:
    """The file system that holds ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._jvm = spark._jvm
        self._fs = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def names(self, folder: str) -> list[str]:
        """Names in ``folder``, sorted; none if it does not exist."""
        path = self._path(folder)
        if not self._fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in self._fs.listStatus(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Give a complete file its final name; the name must be free."""
        if self._fs.exists(self._path(target)) or not self._fs.rename(self._path(source), self._path(target)):
            raise FileExistsError(f"cannot rename {source} to {target}")

    def remove_folder(self, folder: str) -> None:
        """Delete a folder that this run made."""
        self._fs.delete(self._path(folder), True)

    def replace(self, source: str, target: str) -> None:
        """``rename``, taking the place of a file that this run wrote earlier."""
        self._fs.delete(self._path(target), False)
        self.rename(source, target)

    def set_modified(self, path: str, millis: int) -> None:
        self._fs.setTimes(self._path(path), millis, -1)
