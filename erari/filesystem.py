"""File system helpers that work on any storage Spark supports."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified URI, for libraries unaware of the session's default file system."""
        return self._storage.makeQualified(self._path).toUri().toASCIIString()

    def mounted_path(self) -> str | None:
        """Return the local path, or ``None`` if the URI scheme is not ``file:``."""
        uri = self._storage.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory does not exist."""
        if not self._storage.exists(self._path):
            return []
        return [
            status.getPath().getName()
            for status in self._storage.listStatus(self._path)
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the base names of the paths under this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def has_any(self, pattern: str) -> bool:
        return len(self._matches(pattern)) > 0

    def has(self, name: str) -> bool:
        return self._storage.exists(self._path_of(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._storage.getContentSummary(self._path).getLength()

    def make(self) -> None:
        self._storage.mkdirs(self._path)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._storage.create(self._path_of(self._path, name), False).close()

    def make_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit, and return its path."""
        temp_path = self._path_of(self._path, name)
        if self._storage.exists(temp_path):
            raise FileExistsError(temp_path.toString())
        self._storage.mkdirs(temp_path)
        self._storage.deleteOnExit(temp_path)
        return temp_path.toString()

    def remove_temporary(self) -> None:
        """Delete this directory immediately if :meth:`make_temporary` created it; otherwise do nothing."""
        if self._storage.cancelDeleteOnExit(self._path):
            self._storage.delete(self._path, True)

    def _matches(self, pattern: str) -> Sequence:
        return self._storage.globStatus(self._path_of(self._path, pattern)) or []
