"""Helpers for small marker files on any file system that Spark writes to."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

from tailgauge.operators.lineage import get_checkpoint_dir

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


class HadoopDirectory:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry under this directory."""
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._to_path(self.path(name)))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        escaped_root = _GLOB_CHARACTER.sub(r"\\\g<0>", self.location)
        matches = (
            self._files.globStatus(self._to_path(f"{escaped_root}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._to_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Create a text file atomically. It must not already exist."""
        target_path = self._to_path(self.path(name))
        temp_path = self._to_path(target_path.getParent(), f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer created {self.path(name)}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit."""
        location = self.path(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._to_path(location))
        self._files.deleteOnExit(self._to_path(location))
        return location


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory accessible to all executors and deleted on application exit."""
    return HadoopDirectory(spark, get_checkpoint_dir(spark)).create_temporary(prefix)
