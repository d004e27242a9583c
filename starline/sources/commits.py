"""A commit log of versioned JSON manifests that track the active data directories."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from starline.sources.files import Folder


class CommitConflict(RuntimeError):
    """Another job committed first. Nothing was published, so the job is safe to retry."""


class CommitLog:
    """A commit log stored as ``<root>/_commits/1.json``, ``2.json`` and so on.

    Jobs write data to new directories and then commit a manifest with a single rename. The data
    is invisible to readers until then, so an interrupted job leaves the committed state unchanged.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = Folder(spark, f"{root}/_commits")

    def last_version(self) -> int:
        """Return the latest version, or 0 if there is none.

        Versions are contiguous, so an exponential search avoids listing the directory.
        """
        high = 1
        while self._folder.has(f"{high}.json"):
            high *= 2
        low = high // 2
        candidates = range(low + 1, high)
        return low + bisect_left(
            candidates, True, key=lambda n: not self._folder.has(f"{n}.json")
        )

    def read(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(f"{version}.json")) if version else {}

    def commit(self, version: int, manifest: dict[str, Any]) -> None:
        try:
            self._folder.create(f"{version}.json", json.dumps(manifest).encode())
        except FileExistsError as error:
            raise CommitConflict(
                f"{self._folder.uri} already has version {version}"
            ) from error
