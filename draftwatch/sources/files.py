"""Wrappers for Hadoop FileSystem operations that PySpark does not expose."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """The Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or ``None`` if the URI scheme is not ``file``."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names_in(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(path))
        ]

    def read(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write(self, path: str, content: str | bytes) -> None:
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    def temporary_folder(self, parent: str) -> str:
        """Create a directory under ``parent``. Only the new directory is deleted on Spark exit."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir
