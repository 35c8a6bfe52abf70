"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """File operations relative to a root folder on any Hadoop file system. No method deletes files."""

    def __init__(self, spark: SparkSession, root: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(root))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._fs.makeQualified(path).toString()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the root."""
        return [self._name(file_status) for file_status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last matching path in sort order, or None, without fetching the other matches from the JVM."""
        matches = self._matches(pattern)
        return self._name(matches[-1]) if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        stream = self._fs.create(self._hadoop_path(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file by renaming a temporary file, so that readers never see a partial write.

        On file systems with atomic rename, one of two concurrent writers fails with `FileExistsError`.
        """
        self.write_text(temp_name := f"{name}.{uuid.uuid4().hex}.tmp", text)
        temp_path = self._hadoop_path(temp_name)
        target_path = self._hadoop_path(name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.path(name))

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(pattern)) or []

    def _name(self, file_status) -> str:
        return file_status.getPath().toString().removeprefix(f"{self.root}/")

    def _hadoop_path(self, name: str):
        return self._new_path(self.path(name))
