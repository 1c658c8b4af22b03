"""Folder and marker file utilities for any file system Spark is configured to use."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class HadoopPath:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_folder(self) -> bool:
        return self.file_system.getFileStatus(self.path).isDirectory()

    def qualified(self) -> str:
        """Return the fully qualified path, normalized so that equivalent paths compare equal."""
        return self.file_system.makeQualified(self.path).toString()

    def names(self) -> list[str]:
        """List the names of the folder's entries, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.path)
        ]

    def touch(self) -> None:
        """Create an empty file and its parent folders if the file does not exist."""
        self.file_system.createNewFile(self.path)

    def read_marker(self) -> dict[str, Any] | None:
        """Read a JSON marker file, or return None if it does not exist."""
        if not self.exists():
            return None
        stream = self.file_system.open(self.path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_marker(self, content: dict[str, Any]) -> None:
        """Write a JSON marker file atomically by renaming a temporary file."""
        temp_path = self.path.suffix(f".{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self.file_system.rename(temp_path, self.path):
            raise OSError(f"Could not publish {self.qualified()}")


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the metadata of the data files under `paths` to detect changes without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    summary = tuple(files_df.agg(F.count("*"), metadata_hash).first())
    return hashlib.sha256(repr(summary).encode()).hexdigest()[:16]
