"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system containing ``root``. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._to_path(f"{self.root}/{name}")

    def uri(self) -> str:
        """Return the fully qualified root URI, in the format Spark uses for paths under it."""
        return self._system.makeQualified(self._to_path(self.root)).toString()

    def root_is_file(self) -> bool:
        return self._system.isFile(self._to_path(self.root))

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return len(self._system.globStatus(self._path(pattern)) or ()) > 0

    def partition_numbers(self, column: str) -> list[int]:
        """Return the values of the root's ``<column>=<integer>`` partitions in ascending order."""
        statuses = self._system.globStatus(self._path(f"{column}=*")) or ()
        return sorted(
            int(status.getPath().getName().partition("=")[2]) for status in statuses
        )

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._path(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        if self.exists(new_name) or not self._system.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"cannot create {self.root}/{new_name}")

    def remove(self, name: str) -> None:
        self._system.delete(self._path(name), True)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
