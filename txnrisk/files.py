"""Small-file I/O on any file system Spark is configured for (HDFS, object stores, local)."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through Hadoop's ``FileSystem`` with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._file_system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(f"{self.path} was written by another job")
