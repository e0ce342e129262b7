"""Read and write small files alongside Spark output through the Hadoop FileSystem API."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system supported by the session's Hadoop configuration.

    ``path`` is made absolute because the catalog resolves relative paths against a different directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        input_path = self._hadoop_path(str(path))
        self._files = input_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(input_path).toString()

    def names_in(self, relative_path: str) -> list[str]:
        """Return the sorted, non-hidden names in a subdirectory, or an empty list if it does not exist."""
        if not self._files.exists(self._at(relative_path)):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(relative_path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._at(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_bytes``."""
        self.create_bytes(relative_path, text.encode())

    def create_bytes(self, relative_path: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._at(relative_path)
        temp_path = self._hadoop_path(target_path.getParent(), f"_{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"Another writer has created {self.path}/{relative_path}."
            )

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")
