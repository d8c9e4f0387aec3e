"""The end-to-end pipeline, from CDC messages to marts, as one job that a scheduler can rerun."""

from __future__ import annotations

from collections.abc import Mapping

from cartlake.gold import publish_marts
from cartlake.loading import write_snapshot
from cartlake.session import run_concurrently
from cartlake.sources.feeds import Feed
from cartlake.sources.lake import Lake
from cartlake.streaming.bronze import start_bronze, feed_with_snapshots
from cartlake.streaming.runner import await_all
from cartlake.streaming.silver import start_silver
from cartlake.tables import Shop, TableSpec


def run_incremental_load(lake: Lake, feeds: Mapping[TableSpec, Feed]) -> None:
    """Load new feed messages into bronze and then silver, processing tables concurrently.

    Every stream resumes from its checkpoint, so a run reads only data added since the last run.
    """
    lake = lake.with_settings(trigger=None)
    lake.create_namespaces()

    def load_bronze_and_silver(spec: TableSpec) -> None:
        await_all(start_bronze(lake, spec, feeds[spec]))
        await_all(start_silver(lake, spec))

    run_concurrently(lake.spark, load_bronze_and_silver, feeds)


def bootstrap_cdc(
    lake: Lake, source: Shop, snapshot_ts_ms: int, feeds: Mapping[TableSpec, Feed]
) -> None:
    """Load an initial snapshot of `source`, then continue from the live feeds.

    Reruns skip the snapshot and only load new changes.
    """
    if not lake.snapshots().latest().number:
        write_snapshot(lake, source, snapshot_ts_ms, list(feeds))
        run_incremental_load(
            lake, {spec: feed_with_snapshots(lake, spec, None) for spec in feeds}
        )
    run_incremental_load(
        lake,
        {spec: feed_with_snapshots(lake, spec, feed) for spec, feed in feeds.items()},
    )


def refresh_lake(
    lake: Lake, feeds: Mapping[TableSpec, Feed], include_deleted: bool = False
) -> None:
    """Incrementally load bronze and silver from the feeds, then publish all marts."""
    run_incremental_load(lake, feeds)
    publish_marts(lake, lake.shop(include_deleted))
