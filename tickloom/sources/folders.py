"""Directory operations that Spark's readers and writers lack, for any Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path whose file system is resolved from Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._handle = self._files.makeQualified(hadoop_path)
        self.path: str = self._handle.toString()

    def __truediv__(self, child: object) -> Folder:
        return Folder(self._spark, f"{self.path}/{child}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._handle)

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._handle)
        return self

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._files.createNewFile((self / name)._handle)

    def settle(self, name: str, default: str) -> str:
        """Return the value stored under ``name`` in a marker file name, initializing it to ``default`` if absent."""
        if markers := self.find(f"_{name}-*"):
            return markers[0].removeprefix(f"_{name}-")
        self.create().mark(f"_{name}-{default}")
        return default

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        matches = self._files.globStatus((self / pattern)._handle) or []
        return sorted(
            match.getPath().toString()[len(self.path) + 1 :] for match in matches
        )

    def marked(self, pattern: str, marker: str) -> list[str]:
        """Return the subdirectories that match a glob pattern and contain the marker file."""
        return [path.rpartition("/")[0] for path in self.find(f"{pattern}/{marker}")]


class OwnedFolder(Folder):
    """A uniquely named subdirectory owned by the current run. Only these are ever moved or deleted."""

    def __init__(self, parent: Folder, prefix: str = ""):
        super().__init__(parent._spark, f"{parent.path}/{prefix}{uuid.uuid4().hex}")

    def move_to(self, target: Folder) -> None:
        """Rename the directory to ``target``, making all of its files visible at once."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def change_suffix(self, old: str, new: str) -> None:
        """Replace the file suffix ``old`` with ``new``, for formats that Spark writes with a fixed suffix."""
        for name in self.find(f"*{old}"):
            if not self._files.rename(
                (self / name)._handle, (self / f"{name.removesuffix(old)}{new}")._handle
            ):
                raise OSError(f"could not rename {name} in {self.path}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._handle, True)
