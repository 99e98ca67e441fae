"""Directory listing and small text file I/O on any Hadoop file system configured in Spark."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode


def unique_name(prefix: str) -> str:
    """Generate a unique file name from a sanitized prefix and a random suffix."""
    return f"{re.sub(r'[^A-Za-z0-9]+', '_', prefix).strip('_')}-{uuid.uuid4().hex[:16]}"


def decoded_path(uri: str) -> str:
    """Decode a file URI reported by Spark into the format that readers and ``Location`` use."""
    return unquote(uri).replace(":///", ":/", 1)


def source_file_path() -> Column:
    """Return the ``decoded_path`` of each row's source file.

    Filtering on this column prunes files without opening them.
    """
    escaped = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return regexp_replace(url_decode(escaped), "^([^:]*):///", "$1:/")


class Location:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_file = Location(self.spark, f"{self.uri}.{unique_name('pending')}")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self.uri)


class TemporaryFolder(Location):
    """A new, uniquely named directory that is deleted on application exit unless removed earlier.

    This is the only kind of location that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{unique_name(prefix)}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
