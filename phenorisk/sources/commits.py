"""Atomic file commits on any file system that Spark can write to."""

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed a version since this writer read the commit log."""


def _get_file_system(spark: SparkSession, path):
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def get_subfolder_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each immediate subfolder of ``folder``, keyed by name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = _get_file_system(spark, path)
    subfolders = (
        status.getPath() for status in fs.listStatus(path) if status.isDirectory()
    )
    return dict(
        sorted(
            (subfolder.getName(), fs.getContentSummary(subfolder).getLength())
            for subfolder in subfolders
        )
    )


class CommitLog:
    """A log of versioned JSON records in ``<folder>/_commits``. The latest describes the current snapshot.

    Writers write files under unique names and then commit a record that references them. Uncommitted files are never
    visible to readers. Nothing is overwritten or deleted, so readers of earlier versions are unaffected.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(f"{folder}/_commits")
        self._files = _get_file_system(spark, self._folder)
        self.version = self._latest_version()
        self.current: dict | None = self.record(self.version) if self.version else None

    def record(self, version: int) -> dict:
        """Read the commit record for ``version``."""
        with closing(self._files.open(self._record_path(version))) as stream:
            return json.loads(stream.readAllBytes())

    def publish(self, record: dict) -> None:
        """Commit ``record`` as the next version with a single rename."""
        temp_path = self._path(self._folder, f"draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(record).encode())
        target_path = self._record_path(self.version + 1)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(
                f"{target_path.toString()} was published by another writer"
            )
        self.version += 1
        self.current = record

    def _record_path(self, version: int):
        return self._path(self._folder, f"{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by galloping search. Versions are contiguous, so the log need not be listed."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._record_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
