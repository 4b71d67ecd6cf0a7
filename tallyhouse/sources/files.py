"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class SharedFolder:
    """A folder accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, *parts: str) -> str:
        """Join `parts` onto the folder's path."""
        return "/".join([self.path, *parts])

    def uri(self, *parts: str) -> str:
        """Like `child`, but return a fully qualified URI including the file system scheme."""
        return self._files.makeQualified(self._locate(*parts)).toUri().toString()

    def exists(self, *parts: str) -> bool:
        """Return whether the folder, or a path inside it, exists."""
        return self._files.exists(self._locate(*parts))

    def size(self, *parts: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._locate(*parts)).getLength()

    def matching(self, *pattern: str) -> Iterator[str]:
        """Return the names that match a glob pattern, in descending order. Each name is fetched lazily."""
        statuses = self._files.globStatus(self._locate(*pattern)) or []
        return (status.getPath().getName() for status in reversed(statuses))

    def touch(self, *parts: str) -> None:
        """Create an empty file, failing if it already exists."""
        self.write(*parts, content=b"")

    def write(self, *parts: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._files.create(self._locate(*parts), False)) as stream:
            stream.write(content)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._locate())

    def create_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted on application exit, and return its path."""
        if self.exists(name):
            raise FileExistsError(self.child(name))
        self._files.mkdirs(self._locate(name))
        self._files.deleteOnExit(self._locate(name))
        return self.child(name)

    def remove(self, name: str, *parts: str) -> None:
        """Recursively delete a subfolder. Use only on folders that the running application created."""
        self._files.delete(self._locate(name, *parts), True)

    def _locate(self, *parts: str):
        return self._path_class(self.child(*parts))
