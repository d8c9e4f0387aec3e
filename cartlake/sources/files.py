"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Messages are highly repetitive, so Zstandard compresses them far better than the default codec.
ZSTD_OPTIONS = {"parquet.compression.codec.zstd.level": "9"}
PARQUET_COMPRESSION_OPTIONS = {"compression": "zstd", **ZSTD_OPTIONS}


class HadoopFileSystem:
    """Wraps the Hadoop file system for `root`, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, which all processes and the catalog resolve alike."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def remove(self, folder: str) -> None:
        """Delete a directory recursively. Use only on directories created by the current run."""
        self._system.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, path: str, text: str) -> None:
        """Create a small file atomically. Raise `FileExistsError` if it already exists."""
        folder, name = path.rsplit("/", 1)
        temp_path = self._path(f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)


def build_glob_path(folder: str, names: Sequence[str]) -> str:
    """Build a glob matching `names` under `folder`, or a plain path for a single name."""
    return (
        f"{folder}/{names[0]}" if len(names) == 1 else f"{folder}/{{{','.join(names)}}}"
    )


def file_stream_options(max_files_per_batch: int | None) -> dict[str, str]:
    # By default, Spark skips new files with a timestamp over a week older than the newest file's.
    options = {"maxFileAge": "36500d"}
    if max_files_per_batch:
        options["maxFilesPerTrigger"] = str(max_files_per_batch)
    return options
