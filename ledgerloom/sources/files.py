"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Reader option that lets Spark discover partition directories under multiple root paths.
IGNORE_INVALID_PARTITION_PATHS = "ignoreInvalidPartitionPaths"


def literally(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory, given as a path or URI. ``str()`` returns the fully qualified URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> Location:
        return Location(self._spark, f"{self}/{child}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def mounted_path(self) -> str | None:
        """Return the OS path for a ``file:`` URI, or None for any other scheme."""
        uri = str(self)
        return uri.removeprefix("file:") if uri.startswith("file:") else None

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match the pattern."""
        glob_path = Location(self._spark, f"{literally(str(self))}/{pattern}")
        statuses = self._fs.globStatus(glob_path._path)
        return sorted(status.getPath().toString() for status in statuses or ())

    def create(self, text: str = "") -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class OwnedDirectory(Location):
    """A uniquely named directory that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
