"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Paths are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(location)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(root).toString()
        self._made: set[str] = set()

    def path(self, rel_path: str) -> str:
        """Return the fully qualified path for use with Spark readers and writers."""
        return f"{self.location}/{rel_path}"

    def _at(self, rel_path: str):
        return self._hadoop_path(self.path(rel_path))

    def exists(self, rel_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(rel_path))

    def names(self, rel_path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(rel_path):
            return []
        return sorted(
            item.getPath().getName() for item in self._fs.listStatus(self._at(rel_path))
        )

    def size(self, rel_path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._at(rel_path)).getLength()

    def read_text(self, rel_path: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, rel_path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{rel_path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(rel_path) or not self._fs.rename(
            self._at(temp_path), self._at(rel_path)
        ):
            self._fs.delete(self._at(temp_path), False)
            raise FileExistsError(self.path(rel_path))
        self._made.add(rel_path)

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique relative path for the caller to write to."""
        rel_path = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(rel_path)
        return rel_path

    def remove_if_own(self, rel_path: str) -> None:
        """Delete a path only if this instance created or reserved it."""
        if rel_path in self._made:
            self._fs.delete(self._at(rel_path), True)
            self._made.discard(rel_path)
