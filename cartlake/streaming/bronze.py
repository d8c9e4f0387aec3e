"""Bronze layer: parse and store every CDC message."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.erasure import drop_erased_orders
from cartlake.functions.nulls import all_not_null
from cartlake.operators.envelopes import change_log, with_image
from cartlake.operators.frames import union_by_name
from cartlake.plans.history import compact_change_log
from cartlake.sources.feeds import Feed, FileFeed, SnapshotAndLiveFeed
from cartlake.sources.files import HadoopFileSystem
from cartlake.sources.lake import Lake
from cartlake.streaming.dedup import deduplicate_stream
from cartlake.streaming.runner import StreamJob
from cartlake.tables import TableSpec

DEAD_LETTERS = "dead_letters"
ROUTED = "routed"


def start_bronze(lake: Lake, spec: TableSpec, feed: Feed) -> StreamingQuery:
    """Append one row per message to `bronze.<table>`, including malformed messages."""
    job = StreamJob(lake, "bronze", spec.name)
    return job.append(drop_erased_orders(lake, spec, change_log(job.read(feed), spec)))


def feed_with_snapshots(lake: Lake, spec: TableSpec, live_feed: Feed | None) -> Feed:
    """Return a feed that combines `live_feed` with the lake's snapshots of the source table."""
    topic = lake.settings.topic_prefix + spec.name
    return SnapshotAndLiveFeed(
        lake.snapshots(), topic, live_feed, lake.settings.max_files_per_batch
    )


def compact_bronze(lake: Lake, spec: TableSpec, retention_cutoff_ms: int) -> DataFrame:
    """Compact `bronze.<table>` with `compact_change_log` and return the result.

    Safe to run while the table's streams are active. Afterwards, `Lake.unused_folders` lists
    the folders of the replaced batches.
    """
    bronze = lake.bronze(spec)
    bronze.rewrite(lambda df: compact_change_log(df, spec, retention_cutoff_ms))
    return bronze.read()


def start_routing(lake: Lake, feed: Feed, tables: Sequence[str]) -> StreamingQuery:
    """Copy the raw messages of the allow-listed tables to Parquet, partitioned by topic."""
    job = StreamJob(lake, "feeds", ROUTED)
    topics = [lake.settings.topic_prefix + table for table in tables]
    allowed_df = job.read(feed).where(F.col("topic").isin(topics))
    output_path = routed_feed(lake).path
    HadoopFileSystem(lake.spark, output_path).make_folder(output_path)
    writer = allowed_df.writeStream.format("parquet").partitionBy("topic")
    return job.start(writer.option("path", output_path))


def routed_feed(lake: Lake, *tables: str) -> FileFeed:
    """Return a feed over the output of `start_routing`, filtered to `tables` if any are given."""
    topics = [lake.settings.topic_prefix + table for table in tables]
    return FileFeed(lake.path("feeds", ROUTED), topics or None)


def get_invalid_messages(messages_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return messages with no usable merge key for silver, adding `feed` and `reason` columns."""
    parsed_df = with_image(messages_df, {name: spec.columns[name] for name in spec.key})
    reason = (
        F.when(F.isnull("msg_value"), "tombstone")
        .when(F.isnull("envelope"), "unreadable")
        .when(F.isnull("image"), "no_image")
        .when(~all_not_null(*(f"image.{name}" for name in spec.key)), "null_key")
    )
    labelled_df = parsed_df.select(
        F.lit(spec.feed).alias("feed"), reason.alias("reason"), *messages_df.columns
    )
    return labelled_df.where(F.isnotnull("reason"))


def start_dead_letters(lake: Lake, feeds: Mapping[TableSpec, Feed]) -> StreamingQuery:
    """Quarantine each unusable message once, with its raw bytes, in `bronze.dead_letters`."""
    job = StreamJob(lake, "bronze", DEAD_LETTERS)
    invalid_df = union_by_name(
        get_invalid_messages(job.read(feed), spec) for spec, feed in feeds.items()
    )
    return job.append(deduplicate_stream(invalid_df))
