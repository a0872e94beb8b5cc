"""Read and write small metadata files on the same file system as the data (local, HDFS or an object store)."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already created the same commit log entry."""


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name that is valid as both a directory name and a catalog identifier."""
    return f"{prefix}_{uuid.uuid4().hex[-16:]}"


class HadoopDirectory:
    """A directory accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._system.makeQualified(self._as_path(path)).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._as_path(self.path))

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def stamp(self, name: str) -> list[int]:
        """Return a file's size and modification time, for detecting content changes."""
        status = self._system.getFileStatus(self._child(name))
        return [status.getLen(), status.getModificationTime()]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern in this directory, if any."""
        statuses = self._system.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths matching a glob pattern in this directory."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._child(pattern)) or []
        ]

    def names(self, pattern: str) -> list[str]:
        return [path.rpartition("/")[2] for path in self.matches(pattern)]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, without overwriting an existing one."""
        target_path = self._child(name)
        temp_path = self._as_path(
            target_path.getParent(), generate_unique_name("draft")
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by another job."
            )

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")


class TemporaryHadoopDirectory(HadoopDirectory):
    """A new, randomly named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{generate_unique_name('staged')}")
        self._made = self._as_path(self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._made)
        self._system.delete(self._made, True)


class CommitLog:
    """A log of JSON entries in a subdirectory. Versions start at 1, and the highest version is the current one."""

    def __init__(self, directory: HadoopDirectory, subdirectory: str):
        self._folder = directory
        self._subfolder = subdirectory
        self._last_seen = 0

    def latest(self) -> dict[str, Any] | None:
        version = self._last_number()
        return self.entry(version) if version else None

    def entry(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(self._file(version)))

    def add(self, version: int, entry: dict[str, Any]) -> None:
        """Write an entry, failing if another writer has already committed this version."""
        self._folder.create_file(
            self._file(version), json.dumps(entry, indent=2).encode()
        )

    def append(self, entry: dict[str, Any]) -> None:
        self.add(self._last_number() + 1, entry)

    def _last_number(self) -> int:
        """Return the latest version. Streaming logs grow large, so list the directory only if no version is cached."""
        version = self._last_seen or int(
            (self._folder.last_match(f"{self._subfolder}/*.json") or "0").split(".")[0]
        )
        while self._folder.holds(self._file(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def _file(self, version: int) -> str:
        return f"{self._subfolder}/{version:012d}.json"
