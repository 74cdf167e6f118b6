"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")

    def qualified_name(self) -> str:
        """Return the folder's path as Spark reports it, with scheme and authority."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in the folder, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def publish(self, name: str, text: str) -> bool:
        """Atomically create a file unless it already exists, and return whether it was created.

        Safety under concurrent writes depends on the file system's rename semantics: HDFS rejects the second rename.
        """
        temp_path = self._child(f".{name}-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._files.rename(temp_path, self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(
                f"Could not rename {name} to {new_name} in {self.qualified_name()}."
            )

    def read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def set_modified(self, name: str, epoch_millis: int) -> bool:
        """Set a file's modification time and return whether it took effect; object stores silently ignore it."""
        path = self._child(name)
        self._files.setTimes(path, epoch_millis, -1)
        return self._files.getFileStatus(path).getModificationTime() == epoch_millis
