"""Small metadata files and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def create_folder(self) -> None:
        """Create this folder if it doesn't exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create a JSON file atomically. Never overwrites an existing file."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        temp_path = self._hadoop_path(path.getParent(), f"_{uuid.uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value, default=str).encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not create {self.path}")

    def _resolve(self) -> tuple[Any, Any]:
        path = self._hadoop_path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _hadoop_path(self, *parts: Any) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(*parts)


class NumberedFiles:
    """A versioned value stored as a folder of numbered JSON files. The highest version is current."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def last_entry(self) -> dict | None:
        """Return the latest entry, or None if there are no entries."""
        names = self._folder.names()
        return (self._folder / names[-1]).read_json() if names else None

    def entries(self) -> list[dict]:
        """Return all entries, oldest first."""
        return [(self._folder / name).read_json() for name in self._folder.names()]

    def add_entry(self, entry: dict, after: dict | None) -> None:
        """Commit `entry` as the next version. Raises if another writer has committed since `after` was read."""
        version = after["number"] + 1 if after else 0
        (self._folder / f"{version:010d}.json").create_json(
            {"number": version, **entry}
        )
