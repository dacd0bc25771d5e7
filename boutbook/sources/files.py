"""Directory and metadata file utilities for any file system configured in Spark."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's file system, such as HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path.getFileSystem(hadoop_conf)

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def url(self) -> str:
        """Return the fully qualified path as a percent-encoded URL."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._path).getLength()

    def count(self, pattern: str) -> int:
        """Return the number of entries matching a glob pattern, or 0 if the folder is missing."""
        return len(self._files.globStatus(self._path_type(self._path, pattern)) or ())

    def names(self) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it is missing."""
        entries = self._files.globStatus(self._path_type(self._path, "*")) or ()
        return sorted(entry.getPath().getName() for entry in entries)

    def remove(self) -> None:
        """Recursively delete the folder. Only use on folders that this application wrote."""
        self._files.delete(self._path, True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a new text file atomically, so readers never see a partial write."""
        target_path = self._path_type(self._path, name)
        temp_path = self._path_type(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_dir = self._path_type(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()


class Journal:
    """An atomically updated JSON value, stored as an append-only log of numbered files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> Any:
        """Return the latest value, or None if the journal is empty."""
        count = self._folder.count("*.json")
        return (
            json.loads(self._folder.read_text(f"{count:08d}.json")) if count else None
        )

    def append(self, value: Any) -> None:
        name = f"{self._folder.count('*.json') + 1:08d}.json"
        self._folder.add_text(name, json.dumps(value, indent=2))
