"""Versioned releases of a set of tables, with one release published to readers at a time."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cratehouse import filesystem
from cratehouse.errors import TableNotReadyError
from cratehouse.sources.store import TableStore


@dataclass(frozen=True)
class ReleaseRegistry:
    """Registry of numbered releases, each with its own table store, and a journal of release events.

    Each journal entry is a small, atomically written file, and the latest identifies the published release.
    Switching releases is therefore atomic, and readers keep the release they opened. Releases are never deleted.
    """

    spark: SparkSession
    folder: str

    def begin(self) -> int:
        """Return the next unused release number."""
        return max(self._numbers("releases"), default=0) + 1

    def store(self, release: int) -> TableStore:
        """Return the table store for a release."""
        return TableStore(self.spark, f"{self.folder}/releases/{release}")

    def offered(self) -> TableStore:
        """Return the store for the published release, or for the root directory if none is published."""
        published = self._standing()
        return (
            self.store(published[-1])
            if published
            else TableStore(self.spark, self.folder)
        )

    def offer(self, release: int) -> None:
        """Publish a release, making it the current one for readers."""
        other_releases = [number for number in self._standing() if number != release]
        self._record("offered", release, [*other_releases, release])

    def reject(self, release: int, reason: str) -> None:
        """Record why a release was rejected."""
        self._record("rejected", release, self._standing(), reason)

    def roll_back(self) -> None:
        """Roll back to the previously published release."""
        published = self._standing()
        if len(published) < 2:
            raise TableNotReadyError(
                f"{self.folder} has no earlier release to go back to"
            )
        self._record("withdrawn", published[-1], published[:-1])

    def journal(self) -> list[dict]:
        """Return all journal entries, oldest first.

        Each has ``event``, ``release``, ``reason`` and ``standing`` (published releases that were not rolled back).
        """
        return [self._entry(entry_id) for entry_id in sorted(self._numbers("journal"))]

    def _standing(self) -> list[int]:
        entry_ids = self._numbers("journal")
        return self._entry(max(entry_ids))["standing"] if entry_ids else []

    def _entry(self, entry_id: int) -> dict:
        return json.loads(
            filesystem.read_text(self.spark, f"{self.folder}/journal/{entry_id}")
        )

    def _record(
        self, event: str, release: int, published: list[int], reason: str | None = None
    ) -> None:
        entry = json.dumps(
            {
                "event": event,
                "release": release,
                "reason": reason,
                "standing": published,
            }
        )
        entry_id = max(self._numbers("journal"), default=0) + 1
        filesystem.write_text_atomically(
            self.spark, f"{self.folder}/journal/{entry_id}", entry
        )

    def _numbers(self, subdir: str) -> list[int]:
        names = (
            path.rpartition("/")[2]
            for path in filesystem.glob_paths(self.spark, f"{self.folder}/{subdir}/*")
        )
        return [int(name) for name in names if name.isdigit()]
