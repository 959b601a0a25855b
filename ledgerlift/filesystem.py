"""File system operations on any storage accessible to Spark (HDFS, object store, local disk)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system of ``root``, for metadata and small files only."""

    def __init__(self, spark: SparkSession, root: str):
        self._io_utils = spark._jvm.org.apache.commons.io.IOUtils
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and host, so all readers resolve it identically."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._fs.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, directory: str) -> None:
        if not self._fs.mkdirs(self._path(directory)):
            raise OSError(f"cannot create {directory}")

    def move(self, source: str, destination: str) -> None:
        """Rename ``source`` to ``destination``, raising an error if the destination exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._fs.rename(self._path(source), self._path(destination)):
            raise OSError(f"cannot move {source} to {destination}")

    def read_text(self, path: str) -> str:
        if not self.exists(path):
            raise FileNotFoundError(path)
        stream = self._fs.open(self._path(path))
        try:
            return bytes(self._io_utils.toByteArray(stream)).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, raising an error if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a directory named ``prefix`` plus a random suffix, and delete it on context exit."""
        temp_dir = self.session_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)
            self._fs.cancelDeleteOnExit(self._path(temp_dir))

    def session_folder(self, prefix: str) -> str:
        """Create a directory that is deleted on JVM shutdown, even if Python has been killed.

        The library only deletes directories that the same process created with this method.
        """
        session_dir = f"{prefix}{uuid.uuid4().hex}"
        self.make_folder(session_dir)
        self._fs.deleteOnExit(self._path(session_dir))
        return session_dir
