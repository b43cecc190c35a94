"""File operations for jobs, logs and tables on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_mounted(self) -> bool:
        """Whether this is the local file system (``file`` scheme)."""
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def file_sizes(self, path: str) -> Iterator[int]:
        """Yield the sizes of non-hidden files at or under ``path``, listing directories lazily."""
        entries = (
            self._system.listStatusIterator(self._path(path))
            if self.exists(path)
            else None
        )
        while entries and entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith(("_", ".")):
                yield from (
                    self.file_sizes(entry.getPath().toString())
                    if entry.isDirectory()
                    else [entry.getLen()]
                )

    def row_groups(self, path: str) -> int:
        """Return the number of row groups in a Parquet file."""
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_class.open(self._system.getConf(), self._path(path))
        ) as reader:
            return reader.getRowGroups().size()

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return bool(self._system.globStatus(self._path(pattern)))

    def partition_values(self, directory: str, column: str) -> list[str]:
        """List the values of the ``column=value`` partitions directly under ``directory``."""
        statuses = self._system.globStatus(self._path(f"{directory}/{column}=*")) or []
        return sorted(
            status.getPath().getName().partition("=")[2] for status in statuses
        )

    def read_text(self, path: str) -> str:
        """Return the content of a small text file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        staging_path = f"{path}.{uuid.uuid4().hex}"
        with closing(self._system.create(self._path(staging_path), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.publish(staging_path, path)

    def publish(self, staging_path: str, target_path: str) -> None:
        """Atomically rename ``staging_path`` to ``target_path``, or create an empty directory if nothing was staged."""
        source = self._path(staging_path)
        destination = self._path(target_path)
        if self._system.exists(destination):
            raise FileExistsError(f"another writer has published {target_path}")
        if self._system.exists(source):
            succeeded = self._system.mkdirs(
                destination.getParent()
            ) and self._system.rename(source, destination)
        else:
            succeeded = self._system.mkdirs(destination)
        if not succeeded:
            raise OSError(f"could not publish {staging_path} as {target_path}")

    def remove(self, directory: str) -> None:
        """Recursively delete a uniquely named working directory that the caller has just created."""
        self._system.delete(self._path(directory), True)
