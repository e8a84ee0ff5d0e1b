"""I/O for small text files through the session's Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class Folder:
    """A folder containing a small number of metadata files."""

    def __init__(self, spark: SparkSession, location: str):
        self._fs, self._root = hadoop_path(spark, location)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or `[]` if the folder does not exist."""
        if not self._fs.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith("."))

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._fs.exists(self._entry(name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically; raise `FileExistsError` if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry; raise `FileExistsError` if the new name is in use."""
        target = self._entry(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._entry(name), target):
            raise FileExistsError(target.toString())

    def _entry(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")
