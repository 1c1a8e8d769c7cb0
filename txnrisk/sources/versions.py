"""Commit log for replacing an output atomically without deleting any data.

Each version is written to a new directory under ``<path>/data`` and becomes current once a numbered
commit file under ``<path>/_versions`` references it. A job that fails before committing leaves the
previous version intact, and readers keep the snapshot they opened.
"""

from __future__ import annotations

import json
import logging
import uuid
from typing import Any

from pyspark.sql import SparkSession

from txnrisk.files import Location

log = logging.getLogger(__name__)

DATA_FOLDER, NOTES_FOLDER = "data", "_versions"


class CommitLog:
    """Sequentially numbered commits for one output. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.data_folder = f"{self.path}/{DATA_FOLDER}"
        self._notes = Location(spark, f"{self.path}/{NOTES_FOLDER}")
        self.number = 0
        self._current: dict[str, Any] | None = None

    def current(self) -> dict[str, Any] | None:
        """Return the latest commit, or ``None`` if nothing has been published.

        Version numbers are contiguous, so an exponential search finds it without listing the directory.
        """
        latest, step = self.number, 1
        while step:
            latest, step = (
                (latest + step, 2 * step)
                if self._note(latest + step).exists()
                else (latest, step // 2)
            )
        if latest > self.number:
            self._current, self.number = (
                json.loads(self._note(latest).read_text()),
                latest,
            )
        return self._current

    def new_folder(self) -> str:
        """Generate a unique name for a new data directory; see ``resolve``."""
        return uuid.uuid4().hex

    def resolve(self, folder: str) -> str:
        """Return the full path of a data directory. Commits store only names, so the output can be relocated."""
        return f"{self.data_folder}/{folder}"

    def publish(self, commit: dict[str, Any]) -> None:
        """Write ``commit`` as the next version. Fails if another writer has committed since the last ``current()``."""
        self._note(self.number + 1).create_text(json.dumps(commit))
        self._current = commit
        self.number += 1
        log.info("Published version %d of %s", self.number, self.path)

    def _note(self, version: int) -> Location:
        return self._notes / f"{version:012d}.json"
