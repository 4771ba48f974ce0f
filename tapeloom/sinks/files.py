"""File listing and atomic write utilities for any file system available to the Spark session."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

_VISIBLE_FILES_GLOB = "[^_.]*"


class Folder:
    """A directory on HDFS, an object store or local disk, backed by the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._as_path = self._hadoop.Path
        self._system = self._as_path(path).getFileSystem(
            self._context._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return (
            self._system.makeQualified(self._as_path(self.path)).toUri().toASCIIString()
        )

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        return [
            entry.getPath().getName() for entry in self._entries(_VISIBLE_FILES_GLOB)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._as_path(self.path)).getLength()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._system.exists(self._as_path(self.path, name))

    def last_name(self) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        entries = self._entries(_VISIBLE_FILES_GLOB)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern relative to the directory."""
        return [entry.getPath().toString() for entry in self._entries(pattern)]

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._as_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(
        self, name: str, write_fn: Callable[[str], None], replace: bool = False
    ) -> None:
        """Create a file atomically: call ``write_fn`` on a temporary path, then rename it."""
        with self.draft() as temp_path:
            write_fn(temp_path)
            self.move_in(temp_path, name, replace)

    def create_text(self, name: str, text: str, replace: bool = False) -> None:
        """Write a UTF-8 text file atomically using :meth:`create`."""

        def write_text(path: str) -> None:
            stream = self._system.create(self._as_path(path), False)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()

        self.create(name, write_text, replace)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique hidden temporary path and delete anything left there on exit."""
        temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        try:
            yield temp_path
        finally:
            self._system.delete(self._as_path(temp_path), True)

    def move_in(self, source: str, name: str, replace: bool = False) -> None:
        """Rename ``source`` to ``name`` in this directory. Overwriting requires ``replace``."""
        source_path = self._as_path(source)
        target_path = self._as_path(self.path, name)
        if not self.has(name):
            if not self._system.rename(source_path, target_path):
                raise OSError(f"could not rename {source} to {self.path}/{name}")
        elif replace:
            options = self._context._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                self._system.getUri(), self._system.getConf()
            )
            file_context.rename(source_path, target_path, options)
        else:
            raise FileExistsError(f"{self.path}/{name}")

    def _entries(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._as_path(self.path, pattern)) or []
