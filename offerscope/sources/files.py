"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the Hadoop FileSystem API.

    Intended for marker files, listings and renames. Data is only transferred by Spark jobs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop_path = self._hadoop.Path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._system.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a change-detection string built from file count, size and modification time."""
        if not self.exists():
            return "missing"
        summary = self._system.getContentSummary(self._path)
        # Object stores have no folder modification time, but Spark ends a write with this marker.
        success_marker = self / "_SUCCESS"
        mtime_source = success_marker if success_marker.exists() else self
        mtime = self._system.getFileStatus(mtime_source._path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {mtime}"

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = True) -> None:
        """Write a small text file atomically."""
        with self.staging() as staging_dir:
            temp_file = staging_dir / "draft"
            stream = self._system.create(temp_file._path)
            try:
                stream.write(text.encode("utf-8"))
            finally:
                stream.close()
            temp_file.move_to(self, overwrite)

    def move_to(self, target: Location, overwrite: bool = False) -> None:
        """Move with a single rename. Raise if ``target`` exists, unless ``overwrite`` is set."""
        if not overwrite and target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._path.getParent())
        rename_enum = self._hadoop.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        self._hadoop.FileUtil.rename(self._system, self._path, target._path, options)

    def beside(self, prefix: str) -> Location:
        """Return a unique sibling location whose name starts with ``prefix``."""
        parent = self._path.getParent().toString()
        name = self._path.getName()
        return Location(self._spark, f"{parent}/{prefix}{name}-{uuid.uuid4().hex}")

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a hidden staging folder next to this location and delete it on exit."""
        staging_dir = self.beside("_staging-")
        try:
            yield staging_dir
        finally:
            self._system.delete(staging_dir._path, True)
