"""Small-file access on any file system Spark is configured for (HDFS, object store, local)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder whose files are accessed by relative path. Deleting and overwriting are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._as_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._as_path(self / name))

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._as_path(self.path))

    def total_bytes(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        return self._files.getContentSummary(self._as_path(self.path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._name(status) for status in self._matches(pattern)]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._as_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically by renaming a temporary file. Return False if it already exists.

        Concurrent writers are only safe on file systems where rename fails if the destination exists,
        such as HDFS. On an object store or local disk, both writers may succeed.
        """
        if name in self:
            return False
        temp_path = self._as_path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self._files.rename(temp_path, self._as_path(self / name))

    def _matches(self, pattern: str):
        return self._files.globStatus(self._as_path(self / pattern)) or []

    def _name(self, status) -> str:
        return status.getPath().toString()[len(self.path) + 1 :]
