"""File and directory operations on any file system that Spark supports."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class PathSize(NamedTuple):
    """File count and total size in bytes of a file or directory tree."""

    files: int
    bytes: int


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._as_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def size(self) -> PathSize:
        """Return the file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return PathSize(summary.getFileCount(), summary.getLength())

    def count_data_files(self) -> int:
        """Count the files under the directory, excluding its ``_SUCCESS`` marker."""
        return self.size().files - self.holds("_SUCCESS")

    def children(self, pattern: str = "*") -> list[str]:
        """List the sorted entry names matching a glob; empty if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path, self._as_filter(pattern))
        return sorted(entry.getPath().getName() for entry in entries)

    def holds(self, relative_path: str) -> bool:
        """Return whether a path exists relative to this directory."""
        return self._files.exists(self._as_path(self._path, relative_path))

    def remove(self) -> None:
        """Recursively delete a directory created by this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark a directory created by this run for deletion on application exit."""
        self._files.deleteOnExit(self._path)

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        self._files.create(self._path).close()

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()
