"""Manage marker and small metadata files in shared storage through the Hadoop FileSystem API."""

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path on any file system accessible to the session. The path may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop(self):
        path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        return path_class, path_class(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str = ""):
        """Return the Hadoop file system and path for this folder or its child ``name``."""
        path_class, filesystem = self._hadoop
        return filesystem, path_class(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        filesystem, path = self._locate()
        return filesystem.makeQualified(path).toString()

    def exists(self, name: str = "") -> bool:
        filesystem, path = self._locate(name)
        return filesystem.exists(path)

    def is_file(self) -> bool:
        filesystem, path = self._locate()
        return filesystem.getFileStatus(path).isFile()

    def status(self) -> tuple[int, int]:
        """Return the file's size in bytes and its modification time in milliseconds."""
        filesystem, path = self._locate()
        status = filesystem.getFileStatus(path)
        return status.getLen(), status.getModificationTime()

    def total_bytes(self) -> int:
        filesystem, path = self._locate()
        return filesystem.getContentSummary(path).getLength()

    def create(self) -> None:
        filesystem, path = self._locate()
        filesystem.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children. Intended for folders with few entries."""
        filesystem, path = self._locate()
        if not filesystem.exists(path):
            return []
        return sorted(
            child.getPath().getName() for child in filesystem.listStatus(path)
        )

    def count(self, pattern: str) -> int:
        """Count the paths under this folder that match the glob ``pattern``."""
        filesystem, path = self._locate(pattern)
        return len(filesystem.globStatus(path) or ())

    def holds(self, pattern: str) -> bool:
        return self.count(pattern) > 0

    def rename_to(self, target: "Folder") -> None:
        """Move this file or folder to ``target``, which must not exist."""
        filesystem, path = self._locate()
        if not filesystem.rename(path, target._locate()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_note(self, name: str, text: str = "") -> None:
        """Atomically create a small text file."""
        filesystem, temp_path = self._locate(f".{name}-{uuid.uuid4().hex}")
        with closing(filesystem.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not filesystem.rename(temp_path, self._locate(name)[1]):
            raise OSError(f"Could not write {self.path}/{name}")

    def read_note(self, name: str) -> str:
        filesystem, path = self._locate(name)
        with closing(filesystem.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()
