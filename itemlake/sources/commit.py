"""Commit metadata that tracks a table's completed writes and the last applied offset of each source."""

import json
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import SparkSession

from itemlake.sources.cursor import read_cursor
from itemlake.sources.files import SharedPath


class CommitMarker(NamedTuple):
    """A source offset, committed together with the data so that replayed writes can be detected."""

    source: str
    position: int


@dataclass(frozen=True)
class Commit:
    """Table state as of one commit. It lists no file paths and stays small regardless of the number of writes.

    Versions from ``snapshot`` to ``version`` are visible, except those in ``failed``. ``last_rewrite`` is the latest
    version that modified an existing row. ``positions`` maps each source to its offset, and ``versions`` maps it to
    the version that committed that offset. ``layout`` is the declared table layout.
    """

    number: int = 0
    version: int = 0
    snapshot: int = 0
    last_rewrite: int = 0
    failed: list[int] = field(default_factory=list)
    positions: dict[str, int] = field(default_factory=dict)
    versions: dict[str, int] = field(default_factory=dict)
    layout: dict = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, commit_dir: str) -> "Commit":
        # The pointer file avoids a directory listing. It may be stale or missing, but is never ahead of the commits.
        number = read_cursor(spark, f"{commit_dir}/latest")
        if not number and (
            commit_paths := SharedPath(spark, f"{commit_dir}/*.json").matches()
        ):
            number = int(commit_paths[-1].rsplit("/", 1)[1].removesuffix(".json"))
        while _file(spark, commit_dir, number + 1).exists():
            number += 1
        return (
            cls(**json.loads(_file(spark, commit_dir, number).read_text()))
            if number
            else cls()
        )

    def save(self, spark: SparkSession, commit_dir: str) -> None:
        """Write this commit. Raise ``FileExistsError`` if another writer has already used its number."""
        _file(spark, commit_dir, self.number).publish_text(json.dumps(vars(self)))
        SharedPath(spark, f"{commit_dir}/latest").write_text(f"{self.number}\n")

    def with_mark(self, marker: CommitMarker | None) -> "Commit":
        """Return a commit that records the source offset in ``marker``, if any, as applied by the current version."""
        if marker is None:
            return self
        source, position = marker
        return replace(
            self,
            positions=self.positions | {source: position},
            versions=self.versions | {source: self.version},
        )

    def has_applied(self, marker: CommitMarker | None) -> bool:
        return (
            marker is not None
            and marker.source in self.positions
            and self.positions[marker.source] >= marker.position
        )


def _file(spark: SparkSession, commit_dir: str, number: int) -> SharedPath:
    return SharedPath(spark, f"{commit_dir}/{number:010}.json")
