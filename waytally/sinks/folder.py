"""Atomic publishing of output to a folder on the cluster's file system.

Like Spark's own streaming checkpoints, this relies on an atomic rename.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrameWriter, SparkSession


class Folder:
    """Publishes Parquet output as named entries, and can delete the entries it published."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._published: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a local or mounted file system (the `file` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding staged writes and other hidden files."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, writer: DataFrameWriter) -> None:
        """Stage Parquet output, then atomically rename it to `name`. Existing entries are never overwritten."""
        self.move_in(self.stage(writer), name, is_own=True)

    def stage(self, writer: DataFrameWriter) -> str:
        """Write Parquet to a hidden staging directory and return its path."""
        staging_path = self / f"_pending-{uuid.uuid4().hex}"
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(staging_path)
        return staging_path

    def move_in(self, source: str, name: str, is_own: bool = False) -> None:
        """Move the completed directory `source` here as `name`. If `is_own`, mark it as published by this instance."""
        if name in self or not self._files.rename(
            self._hadoop_path(source), self._hadoop_path(self / name)
        ):
            raise OSError(
                f"could not publish {self / name}; is another job writing there?"
            )
        if is_own:
            self._published.add(name)

    def retract(self, name: str) -> None:
        """Delete an entry if this instance published it. Entries from other runs are not affected."""
        if name in self._published:
            self._files.delete(self._hadoop_path(self / name), True)
            self._published.remove(name)
