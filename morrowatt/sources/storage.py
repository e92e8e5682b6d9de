"""File system operations that DataFrame readers and writers lack, for any file system Spark supports."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Spark ignores files and directories whose name starts with an underscore or a dot.
VISIBLE_FILE_GLOB = "[^_.]*"


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List ``path``, ``length`` and ``modified_at`` for all data files at or under ``paths``, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.select(
        "path", "length", files_df["modificationTime"].alias("modified_at")
    )


class Storage:
    """Wrapper around the Hadoop FileSystem for ``path``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def names(self, directory: str, pattern: str = VISIBLE_FILE_GLOB) -> list[str]:
        """Return the sorted entry names matching a glob. For small listings only, as each name needs Py4J calls."""
        return sorted(
            status.getPath().getName() for status in self._matches(directory, pattern)
        )

    def count(self, path: str, pattern: str = VISIBLE_FILE_GLOB) -> int:
        """Count the entries matching a glob. Suitable for large directories. A file counts as one visible entry."""
        if self._files.isFile(self._path(path)):
            return int(pattern == VISIBLE_FILE_GLOB)
        return len(self._matches(path, pattern))

    def first_name(self, directory: str) -> str | None:
        """Return the name of the first visible entry, or ``None`` if there is none. Suitable for large directories."""
        matches = self._matches(directory, VISIBLE_FILE_GLOB)
        return matches[0].getPath().getName() if matches else None

    def make_folder(self, directory: str) -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._path(directory))

    def move(self, source: str, destination: str) -> None:
        """Move a file or directory. Raises ``OSError`` if the destination exists or the rename fails."""
        if self.exists(destination) or not self._files.rename(
            self._path(source), self._path(destination)
        ):
            raise OSError(f"cannot move {source} to {destination}")

    def write_note(self, path: str, content: dict) -> None:
        """Write a small JSON file."""
        stream = self._files.create(self._path(path), True)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()

    def read_note(self, path: str) -> dict | None:
        """Read a small JSON file. Return ``None`` if it is missing, or ``{}`` if it was only partially written."""
        if not self.exists(path):
            return None
        stream = self._files.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return {}
        finally:
            stream.close()

    def remove(self, temp_dir: str) -> None:
        """Recursively delete a directory. Use only for uniquely named directories the caller created in this run."""
        self._files.delete(self._path(temp_dir), True)

    def remove_at_exit(self, temp_dir: str) -> None:
        """Delete a directory on application exit. The same restriction applies as for :meth:`remove`."""
        self._files.deleteOnExit(self._path(temp_dir))

    def _matches(self, directory: str, pattern: str) -> Sequence:
        return self._files.globStatus(self._path(f"{directory}/{pattern}")) or ()
