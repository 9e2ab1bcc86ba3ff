"""Listing, rename and marker file utilities for any file system the session can access.

Only paths and small marker files go through the driver. Spark tasks read and write the data.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import SparkSession

# Paths that Hadoop would neither normalise nor percent-encode can skip the JVM call.
_PLAIN_NAMES = re.compile(r"\w[\w.=-]*(/\w[\w.=-]*)*", re.ASCII)
_PLAIN_PATH = re.compile(r"[\w.=/:-]+", re.ASCII)


class Location:
    """A file or directory on a Hadoop file system. The path is never treated as a glob."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._classes = {}
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._qualified = self._fs.makeQualified(hadoop_path)
        self._text = self._qualified.toString()

    @property
    def _path(self):
        if self._qualified is None:
            self._qualified = self._java("org.apache.hadoop.fs.Path")(self._text)
        return self._qualified

    def _java(self, class_name: str):
        if class_name not in self._classes:
            self._classes[class_name] = getattr(self._jvm, class_name)
        return self._classes[class_name]

    def __str__(self) -> str:
        return self._text

    def __repr__(self) -> str:
        return f"Location({self._text!r})"

    def __truediv__(self, name: str) -> Location:
        if not _PLAIN_NAMES.fullmatch(name):
            return Location(self.spark, f"{self}/{name}")
        child = copy(self)
        child._text, child._qualified = f"{self._text.removesuffix('/')}/{name}", None
        return child

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._path.getParent().toString())

    @property
    def uri(self) -> str:
        """The percent-encoded URI, as file scans report it in ``_metadata.file_path``."""
        if _PLAIN_PATH.fullmatch(self._text):
            return self._text
        return self._java("org.apache.hadoop.fs.Path")(self._text).toUri().toString()

    def resolved(self) -> Location:
        """Resolve an existing ViewFS path through the mount table; return other paths as is."""
        if not self._text.startswith("viewfs:") or not self.exists():
            return self
        return Location(self.spark, self._fs.resolvePath(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def total_size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return sorted entry names, including hidden ones; empty if this is not a directory."""
        if not self.is_folder():
            return []
        statuses = self._fs.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to avoid one Py4J call per entry.
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def make_folder(self) -> Location:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create folder {self}")
        return self

    def touch(self) -> Location:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._path, False).close()
        return self

    def write_text(self, text: str) -> Location:
        """Create or overwrite a small marker file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)
        if self._fs.getFileStatus(self._path).getModificationTime() != epoch_millis:
            raise OSError(f"the file system of {self} does not keep modification times")

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        # The local file system cannot build a checksum file path for a name containing a colon.
        needs_raw_fs = self._text.startswith("file:") and ":" in self.name + target.name
        filesystem = self._fs.getRawFileSystem() if needs_raw_fs else self._fs
        if not filesystem.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def can_concatenate(self) -> bool:
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concatenate(self, siblings: list[Location]) -> None:
        """Concatenate sibling files onto this one, removing them. HDFS does not copy the data."""
        path_class = self._java("org.apache.hadoop.fs.Path")
        paths = self.spark.sparkContext._gateway.new_array(path_class, len(siblings))
        paths[:] = [sibling._path for sibling in siblings]
        self._fs.concat(self._path, paths)

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def pending_folder(self) -> Iterator[Location]:
        """Yield a new hidden staging subdirectory, deleting it and its contents on exit."""
        staging_dir = (self / f"_pending-{uuid.uuid4().hex}").make_folder()
        try:
            yield staging_dir
        finally:
            staging_dir.remove()


def is_hidden(name: str) -> bool:
    """Return whether Spark's file sources ignore a file with this name."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def escape_glob_path(path: str | Location) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))
