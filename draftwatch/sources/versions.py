"""Atomic, versioned writes to any file system that Spark supports.

Overwriting a directory deletes the old result before the new one exists. Instead, each write goes
to a directory with the next version number and becomes visible once its commit file exists. Only
that small file is renamed, never the data, and earlier output is never modified or deleted::

    <path>/v000001/_commit.json
    <path>/v000002/_commit.json     the current version
    <path>/v000003/                 uncommitted: in progress, or left by an interrupted run
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from draftwatch.sources.files import FileSystem

logger = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"
VERSION_PREFIX = "v"


@dataclass(frozen=True)
class Version:
    """A committed version, with its commit metadata in ``note``."""

    path: str
    note: dict[str, Any]

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class VersionedFolder:
    """A directory of versions. Supports concurrent readers, but only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)

    def newest_first(self) -> Iterator[Version]:
        for version_number in sorted(self._numbers(), reverse=True):
            path = self._version_path(version_number)
            if self._files.exists(f"{path}/{COMMIT_FILE}"):
                yield Version(
                    path, json.loads(self._files.read(f"{path}/{COMMIT_FILE}"))
                )

    def current(self) -> Version:
        for version in self.newest_first():
            return version
        raise FileNotFoundError(f"nothing has been written to {self.path}")

    def has_reached(self, position: int) -> bool:
        """Return whether the latest version was committed at or after ``position``.

        Non-idempotent writers record an increasing position with each commit to detect replays.
        """
        latest_version = next(self.newest_first(), None)
        last_position = (
            None if latest_version is None else latest_version.note.get("position")
        )
        return last_position is not None and last_position >= position

    @contextmanager
    def new_version(self, **metadata: Any) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        path = self._version_path(max(self._numbers(), default=0) + 1)
        # The draft file reserves the version: a concurrent writer with the same number fails here.
        self._files.write(f"{path}/{COMMIT_FILE}.draft", json.dumps(metadata))
        yield path
        self._files.rename(f"{path}/{COMMIT_FILE}.draft", f"{path}/{COMMIT_FILE}")
        logger.info("wrote %s", path)

    def _numbers(self) -> list[int]:
        names = (
            name
            for name in self._files.names_in(self.path)
            if name.startswith(VERSION_PREFIX)
        )
        suffixes = (name.removeprefix(VERSION_PREFIX) for name in names)
        return [int(suffix) for suffix in suffixes if suffix.isdecimal()]

    def _version_path(self, version_number: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version_number:06d}"
