"""Hadoop FileSystem wrapper for file operations that the DataFrame API lacks, on any storage Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystemPath:
    """A file or directory, with its Hadoop file system resolved from the path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def address(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._files.isDirectory(self._path)

    def names(self) -> Iterator[str]:
        """Yield the entry names visible to Spark in arbitrary order, or nothing if the directory does not exist."""
        for status in self._files.listStatus(self._path) if self.exists() else ():
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def has(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this directory."""
        return self._files.exists(self._child(relative_path))

    def create_marker(self, relative_path: str, text: str = "") -> None:
        """Atomically create a small file in this directory by writing a temporary file and renaming it.

        Raises ``FileExistsError`` if the target already exists.
        """
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_note(temp_name, text)
        if self.has(relative_path) or not self._files.rename(
            self._child(temp_name), self._child(relative_path)
        ):
            raise FileExistsError(f"{self._child(relative_path)} already exists")

    def write_note(self, relative_path: str, text: str) -> None:
        """Write a small text file in place. The write is not atomic, so readers may see partial contents."""
        with closing(self._files.create(self._child(relative_path), True)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the small text file at this path. Raises ``FileNotFoundError`` if the path is not a file."""
        if not self.exists() or self.is_folder():
            raise FileNotFoundError(f"{self._path} is not a file")
        return self.read_note("")

    def read_note(self, relative_path: str) -> str:
        """Read a small text file under this directory."""
        with closing(self._files.open(self._child(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _child(self, relative_path: str):
        return self._path.suffix(f"/{relative_path}")
