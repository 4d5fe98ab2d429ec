"""Commit log for keyed tables. Each commit is a numbered manifest of all active data folders.

::

    table/commits/0000000018.json
    table/data/_write=0000000017-5d0c7be2/_month=2020_04/part-...parquet
    table/data/_write=0000000018-93a44f18/_month=any/part-...parquet

Data is written first and stays invisible until a commit references it. A commit is published by an
atomic rename that fails if its number already exists. Of two writers starting from the same
snapshot only one succeeds, and an interrupted writer either commits or leaves the table unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from heatledger.functions.ranges import Ranges
from heatledger.sources.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. The failed write leaves the table unchanged."""


@dataclass(frozen=True)
class Partition:
    """A month partition, with its folder and the ranges of reported days it contains."""

    month: str
    folder: str
    days: Ranges


@dataclass(frozen=True)
class Commit:
    """A table snapshot: compacted partitions, later appends and user-defined metadata."""

    number: int = 0
    partitions: Sequence[Partition] = ()
    appends: Sequence[str] = ()
    notes: Mapping[str, int] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        """All data folders referenced by this commit."""
        return [*(partition.folder for partition in self.partitions), *self.appends]


def last_commit(commit_log: Folder) -> Commit:
    """Return the latest commit, or an empty snapshot if there is none."""
    filenames = [
        filename for filename in commit_log.names() if filename.endswith(".json")
    ]
    if not filenames:
        return Commit()
    manifest = json.loads(commit_log.read_text(max(filenames)))
    return Commit(
        **manifest
        | {"partitions": [Partition(**entry) for entry in manifest["partitions"]]}
    )


def publish(commit: Commit, commit_log: Folder) -> str:
    """Publish the next commit and return its filename. Fail if another writer committed first."""
    filename = f"{commit.number:010}.json"
    is_stale = any(
        existing.endswith(".json") and existing >= filename
        for existing in commit_log.names()
    )
    if is_stale or not commit_log.publish_text(filename, json.dumps(asdict(commit))):
        raise ConcurrentWriteError(
            f"another job has already made commit {commit.number}"
        )
    return filename
