"""Utilities for Hadoop-compatible file systems."""

import json
import uuid

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has already written a journal entry with the same sequence number."""


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def get_file_status(spark: SparkSession, uri: str):
    """Return the Hadoop `FileStatus` for a URI from `DataFrame.inputFiles`."""
    file_system, path = resolve_path(spark, spark._jvm.java.net.URI(uri))
    return file_system.getFileStatus(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


class Journal:
    """An append-only log stored as a folder of numbered JSON files. Entries are atomic and immutable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._file_system, self._path = resolve_path(spark, folder)

    def latest(self) -> tuple[int, dict | None]:
        """Return the highest sequence number and its entry, or `(0, None)` if the journal is empty."""
        statuses = self._file_system.globStatus(self._path.suffix("/[0-9]*.json"))
        if not statuses:
            return 0, None
        path = statuses[-1].getPath()
        stream = self._file_system.open(path)
        try:
            return int(path.getName().removesuffix(".json")), json.loads(
                stream.readAllBytes()
            )
        finally:
            stream.close()

    def write(self, sequence_number: int, entry: dict) -> None:
        """Commit an entry atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._path.suffix(f"/_{uuid.uuid4().hex}")
        final_path = self._path.suffix(f"/{sequence_number:012d}.json")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if self._file_system.exists(final_path) or not self._file_system.rename(
            temp_path, final_path
        ):
            raise ConcurrentWriteError(
                f"entry {sequence_number} of {self.folder} has been written by another job"
            )

    def append(self, entry: dict) -> None:
        """Write an entry with the next sequence number."""
        self.write(self.latest()[0] + 1, entry)
