"""Directory and marker file operations using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._file_system.makeQualified(self._path).toUri().getPath().rstrip("/")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._file_system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def move_data_to(self, target: Location) -> None:
        """Move data files and partition directories into ``target`` without overwriting existing files."""
        self._file_system.mkdirs(target._path)
        existing_names = set(target.names())
        for name in self.names():
            if name.startswith(("_", ".")):
                continue
            if name in existing_names and (self / name).is_folder():
                (self / name).move_data_to(target / name)
            elif name not in existing_names and not self._file_system.rename(
                (self / name)._path, (target / name)._path
            ):
                raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def write_note(self, text: str = "") -> None:
        """Atomically write a small text file to this path."""
        temp_path = self._path.suffix(".draft")
        stream = self._file_system.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._path):
            raise OSError(f"could not write {self.path}")

    def read_note(self) -> str:
        """Read a text file written by ``write_note``."""
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read the entire contents of a small file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


class UniqueDirectory(Location):
    """A uniquely named directory. This is the only type of path that the library deletes."""

    def __init__(self, parent: Location) -> None:
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")

    def remove(self, first: str | None = None) -> None:
        """Recursively delete the directory.

        Deletion is not atomic, so pass any completion marker as ``first`` to delete it before the other files.
        """
        if first:
            self._file_system.delete((self / first)._path, False)
        self._file_system.delete(self._path, True)
