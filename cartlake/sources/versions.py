"""Atomic commits on a plain file system.

Data is written to a new staging folder and becomes visible once a small numbered commit file
references it. A job that fails before the commit leaves the previous version in place, and
readers keep seeing the version they opened. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from cartlake.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class Version:
    number: int
    folders: list[str]
    details: dict

    @property
    def notes(self) -> dict:
        return self.details.get("notes", {})


UNPUBLISHED = Version(0, [], {})


class VersionLog:
    """Single-writer commit log for a path, with versions numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.files = HadoopFileSystem(spark, path)
        self.path = self.files.qualified(path)

    def _entry(self, number: int) -> str:
        return f"{self.path}/_versions/{number:012d}.json"

    def _load(self, number: int) -> Version:
        if not number:
            return UNPUBLISHED
        return Version(**json.loads(self.files.read_text(self._entry(number))))

    def latest(self) -> Version:
        """Find the latest version by exponential search, since listing a long log is slow."""
        number, step = 0, 1
        while step:
            if self.files.exists(self._entry(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self._load(number)

    def recent(self, count: int) -> list[Version]:
        """Return the last `count` versions, oldest first. `UNPUBLISHED` counts as a version."""
        latest = self.latest().number
        return [
            self._load(n) for n in range(max(0, latest - max(1, count) + 1), latest + 1)
        ]

    def new_folder(self, after: Version) -> str:
        return f"v{after.number + 1}-{uuid.uuid4().hex[:8]}"

    def publish(self, after: Version, folders: list[str], **details) -> None:
        """Commit the version following `after`. Raise FileExistsError if it already exists."""
        version = Version(after.number + 1, folders, details)
        self.files.write_once(self._entry(version.number), json.dumps(asdict(version)))

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List folders not used by the last `keep_versions` versions or an in-progress write."""
        retained = self.recent(keep_versions)
        referenced_folders = {
            folder for version in retained for folder in version.folders
        }
        unused = []
        for path in self.files.matching(f"{self.path}/v[0-9]*-*"):
            name = path.removeprefix(f"{self.path}/")
            if (
                name not in referenced_folders
                and int(name[1:].split("-")[0]) <= retained[0].number
            ):
                unused.append(path)
        return sorted(unused)
