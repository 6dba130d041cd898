"""Small-file I/O and directory listings on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on HDFS, an object store or local disk. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._locate(name))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def read_json(self, name: str) -> dict:
        stream = self._system.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        self._system.mkdirs(self._locate(name))

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        staging_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._system.create(self._locate(staging_name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or directory to its final name, which must not already exist."""
        target = self._locate(name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target):
            raise FileExistsError(self.path_of(name))
        if not self._system.rename(self._locate(staging_name), target):
            raise OSError(
                f"can't rename {self.path_of(staging_name)} to {self.path_of(name)}"
            )

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))
