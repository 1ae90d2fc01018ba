"""Versioned daily partitions that can be overwritten without modifying files used by concurrent readers or writers.

Each load writes to its own directory, `_versions/<load>`. It then commits a partition by creating the marker
directory `_published/<day>/<version>-<load>`, and the load with the highest version number is current.
Nothing is renamed, locked or deleted, so an interrupted load leaves each partition at its old or new version.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from taplake.runtime import generate_unique_name
from taplake.sources import files

_WITHDRAWN, _CLAIMED = "withdrawn", "claimed"


class LoadTransaction(NamedTuple):
    """A load's name and reserved version numbers by date. Other dates are assigned a version at publish time."""

    name: str
    turns: dict[date, int]


@dataclass(frozen=True)
class PartitionVersions:
    """Tracks versions of the daily partitions under `root`, whose directories are named `<day_column>=<day>`."""

    spark: SparkSession
    root: str
    day_column: str

    def begin(self, reserved_days: Iterable[date] = ()) -> LoadTransaction:
        """Start a load and reserve versions for `reserved_days`. Versions assigned later take precedence."""
        versions = self._next_turns(reserved_days)
        self._mark({day: f"{version}-{_CLAIMED}" for day, version in versions.items()})
        return LoadTransaction(generate_unique_name("load"), versions)

    def folder(self, load: LoadTransaction) -> str:
        return f"{self.root}/_versions/{load.name}"

    def days_in(self, path: str) -> list[date]:
        name_parts = (
            name.partition("=") for name in files.list_child_names(self.spark, path)
        )
        return sorted(
            date.fromisoformat(day)
            for column, _, day in name_parts
            if column == self.day_column
        )

    def publish(self, load: LoadTransaction, days: Iterable[date]) -> None:
        """Commit a finished load for `days`. Partitions for which it wrote no data become empty."""
        days, written_days = set(days), self.days_in(self.folder(load))
        versions = load.turns | self._next_turns(days - load.turns.keys())
        self._mark(
            {
                day: f"{versions[day]}-{load.name if day in written_days else _WITHDRAWN}"
                for day in days
            }
        )

    def current(self, days: Iterable[date] | None = None) -> dict[date, str | None]:
        """Return each published partition's current path (None if empty), optionally filtered to `days`."""
        return {day: paths[-1] for day, paths in self._publications(days).items()}

    def retired(self) -> list[str]:
        """Return the paths of superseded versions. They are retained for active readers and may be left to expire."""
        return [
            path
            for paths in self._publications(None).values()
            for path in paths[:-1]
            if path
        ]

    def _marks(self, days: Iterable[date] | None) -> list[tuple[date, int, str]]:
        day_pattern = "*" if days is None else ",".join(map(str, days))
        paths = (
            files.glob_paths(
                self.spark, f"{self.root}/_published", f"{{{day_pattern}}}/*"
            )
            if day_pattern
            else []
        )
        markers = (
            (day, *marker.split("-", 1))
            for *_, day, marker in (path.split("/") for path in paths)
        )
        return sorted(
            (date.fromisoformat(day), int(version), load_name)
            for day, version, load_name in markers
        )

    def _publications(
        self, days: Iterable[date] | None
    ) -> dict[date, list[str | None]]:
        paths_by_day = defaultdict(list)
        for day, _, load_name in self._marks(days):
            if load_name != _CLAIMED:
                path = f"{self.root}/_versions/{load_name}/{self.day_column}={day}"
                paths_by_day[day].append(None if load_name == _WITHDRAWN else path)
        return paths_by_day

    def _next_turns(self, days: Iterable[date]) -> dict[date, int]:
        versions = dict.fromkeys(days, 1)
        return versions | {
            day: version + 1 for day, version, _ in self._marks(versions)
        }

    def _mark(self, markers: dict[date, str]) -> None:
        files.make_folders(
            self.spark,
            f"{self.root}/_published",
            [f"{day}/{marker}" for day, marker in markers.items()],
        )
