"""Shared base for live views. No watermarks are used, so late messages are never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartlake.sources.keyed import KeyedTable
from cartlake.sources.lake import Lake
from cartlake.streaming.runner import StreamJob


@dataclass(frozen=True)
class LiveView:
    """A keyed gold table that a streaming job updates on every micro-batch."""

    name: str
    key: Sequence[str]
    schema: str

    def job(self, lake: Lake) -> StreamJob:
        return StreamJob(lake, "gold", self.name)

    def table(self, lake: Lake) -> KeyedTable:
        return lake.keyed("gold", self.name, self.key)

    def state(self, lake: Lake, suffix: str, key: Sequence[str]) -> KeyedTable:
        """Return an internal table for streaming state that the view does not expose."""
        return lake.keyed("state", f"{self.name}_{suffix}", key)

    def read(self, lake: Lake) -> DataFrame:
        return self.table(lake).read(if_missing=self.schema)
