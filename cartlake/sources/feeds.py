"""Streaming sources for CDC messages: Kafka, or Parquet files with the same schema."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from pathlib import PurePosixPath
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartlake.functions.instants import epoch_ms
from cartlake.settings import Settings
from cartlake.sources.files import (
    PARQUET_COMPRESSION_OPTIONS,
    HadoopFileSystem,
    file_stream_options,
)
from cartlake.sources.versions import VersionLog

# `topic` comes last because it may be the partition column of a message directory.
MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition int, msg_timestamp timestamp,"
    " msg_key binary, msg_value binary, topic string"
)

# Each Parquet row group is read by a single task. If message files have fewer row groups than
# the cluster has cores, set this to the number of partitions to shuffle into before parsing.
PARSE_TASKS_OPTION = "spark.cartlake.parseTasks"


def get_parse_task_count(spark: SparkSession) -> int:
    return int(spark.conf.get(PARSE_TASKS_OPTION, "0"))


def repartition_for_parsing(messages: DataFrame) -> DataFrame:
    num_tasks = get_parse_task_count(messages.sparkSession)
    return messages.repartition(num_tasks) if num_tasks else messages


class FeedReader(Protocol):
    """Interface a streaming job must implement to read a feed; see `StreamJob`."""

    spark: SparkSession
    checkpoint: str

    def remember(self, name: str, default_factory: Callable[[], object]) -> object: ...

    def run_ahead(self, writer: DataStreamWriter, checkpoint: str) -> None: ...


class Feed(Protocol):
    def stream(self, reader: FeedReader) -> DataFrame:
        """Return a streaming DataFrame of messages with `MESSAGE_SCHEMA`."""


@dataclass(frozen=True)
class KafkaFeed:
    """Feed backed by Kafka topics. Requires the Spark Kafka connector on the classpath."""

    servers: str
    topics: Sequence[str]
    start_from: str = "earliest"
    max_offsets_per_batch: int | None = None

    def options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
        }
        if self.start_from in ("earliest", "latest"):
            options["startingOffsets"] = self.start_from
        elif self.start_from.startswith("{"):
            offsets = json.loads(self.start_from)
            options["startingOffsets"] = json.dumps(dict.fromkeys(self.topics, offsets))
        else:
            options["startingTimestamp"] = str(epoch_ms(self.start_from))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        if self.max_offsets_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_batch)
        return options

    def stream(self, reader: FeedReader) -> DataFrame:
        # Topics have few partitions; minPartitions splits their offset ranges to use all cores.
        num_cores = reader.spark.sparkContext.defaultParallelism
        records = reader.spark.readStream.load(
            format="kafka", minPartitions=num_cores, **self.options()
        )
        return from_kafka_records(records)


def from_kafka_records(records: DataFrame) -> DataFrame:
    kafka_columns = ("offset", "partition", "timestamp", "key", "value")
    return records.select(
        *(F.col(name).alias(f"msg_{name}") for name in kafka_columns), "topic"
    )


@dataclass(frozen=True)
class FileFeed:
    """Feed backed by a Parquet file, directory or glob. New messages arrive as new files.

    `start_from` follows Kafka semantics: it resolves to one offset per topic partition when the
    query first starts, and later runs resume from the checkpoint.

    Spark never splits a file across micro-batches. To enforce `max_offsets_per_batch`, messages
    are first spooled, unparsed and without a shuffle, to files of at most `rows_per_file` rows
    under the query's checkpoint. Each batch then reads as many spool files as the limit allows.
    After the first run the limit can be raised or removed, but it cannot be added, or lowered
    below the row limit of a spool file.
    """

    path: str
    topics: Sequence[str] | None = None
    start_from: str = "earliest"
    max_files_per_batch: int | None = None
    max_offsets_per_batch: int | None = None
    rows_per_file: int = Settings.rows_per_file

    def paced_by(self, settings: Settings) -> FileFeed:
        """Return a copy of this feed with the start position and rate limits from `settings`."""
        names = (
            "start_from",
            "max_files_per_batch",
            "max_offsets_per_batch",
            "rows_per_file",
        )
        return replace(self, **{name: getattr(settings, name) for name in names})

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages as a batch DataFrame."""
        return self._subscribed(spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))

    def stream(self, reader: FeedReader) -> DataFrame:
        spark = reader.spark
        limit = self.max_offsets_per_batch
        feed_id = zlib.crc32(
            ",".join(self.topics or [PurePosixPath(self.path).name]).encode()
        )
        offsets, spool_rows = reader.remember(
            f"feed-{feed_id:08x}",
            lambda: (
                self._find_start_offsets(spark),
                limit and min(limit, self.rows_per_file),
            ),
        )
        if limit and not 0 < (spool_rows or 0) <= limit:
            raise ValueError(
                f"{reader.checkpoint} was started for batches of over {limit} messages"
            )

        # A file stream rejects a single file path but accepts a glob matching only that file.
        is_file = HadoopFileSystem(spark, self.path).is_file(self.path)
        path = f"{self.path[:-1]}[{self.path[-1]}]" if is_file else self.path
        messages = self._subscribed(
            _stream_message_files(spark, path, self.max_files_per_batch)
        )
        if offsets:
            start_offsets = F.from_json(
                F.lit(json.dumps(offsets)), "map<string,bigint>"
            )
            is_in_range = F.col("msg_offset") >= start_offsets[_topic_partition()]
            messages = messages.where(F.coalesce(is_in_range, F.lit(True)))
        if not spool_rows:
            return repartition_for_parsing(messages)

        spool_dir = f"{reader.checkpoint}/spool-{feed_id:08x}"
        HadoopFileSystem(spark, spool_dir).make_folder(
            f"{spool_dir}/messages/_spark_metadata"
        )
        sink_options = {
            "path": f"{spool_dir}/messages",
            "maxRecordsPerFile": spool_rows,
            **PARQUET_COMPRESSION_OPTIONS,
        }
        spool_writer = messages.writeStream.format("parquet").options(**sink_options)
        reader.run_ahead(spool_writer, f"{spool_dir}/progress")
        return _stream_message_files(
            spark, f"{spool_dir}/messages", limit and limit // spool_rows
        )

    def _subscribed(self, messages: DataFrame) -> DataFrame:
        if self.topics is None:
            return messages
        return messages.where(F.col("topic").isin(list(self.topics)))

    def _find_start_offsets(self, spark: SparkSession) -> dict[str, int | None]:
        """Return the start offset per topic partition. Partitions without one are read in full."""
        if self.start_from == "earliest":
            return {}
        end_offset = F.max("msg_offset") + 1
        if self.start_from == "latest":
            start_offset = end_offset
        elif self.start_from.startswith("{"):
            offsets = F.from_json(
                F.lit(self.start_from), "map<string,bigint>", {"mode": "FAILFAST"}
            )
            start_offset = F.max(offsets[F.col("msg_partition").cast("string")])
        else:
            is_in_range = F.unix_millis("msg_timestamp") >= epoch_ms(self.start_from)
            start_offset = F.coalesce(
                F.min(F.when(is_in_range, F.col("msg_offset"))), end_offset
            )
        return dict(
            self.read(spark).groupBy(_topic_partition()).agg(start_offset).collect()
        )


@dataclass(frozen=True)
class SnapshotAndLiveFeed:
    """Unions a topic's published snapshots and its `live` feed into one stream.

    A stream can ingest a snapshot while `live` is None and add the live feed on a later run. New
    snapshots can be published at any time. The checkpoint tracks each source's offsets separately.
    """

    snapshots: VersionLog
    topic: str
    live: Feed | None
    max_files_per_batch: int | None = None

    def stream(self, reader: FeedReader) -> DataFrame:
        def stream_snapshots(folders: list[str]) -> DataFrame:
            # A glob is allowed to match nothing, or different directories on the next run.
            path = f"{self.snapshots.path}/{{{','.join(folders) or 'none'}}}/topic={self.topic}"
            messages = _stream_message_files(
                reader.spark, path, self.max_files_per_batch
            )
            return messages.withColumn("topic", F.lit(self.topic))

        live_messages = self.live.stream(reader) if self.live else stream_snapshots([])
        return stream_snapshots(self.snapshots.latest().folders).unionByName(
            live_messages
        )


def _stream_message_files(
    spark: SparkSession, path: str, max_files_per_batch: int | None
) -> DataFrame:
    options = file_stream_options(max_files_per_batch)
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(path)


def _topic_partition() -> Column:
    return F.concat_ws("/", "topic", F.col("msg_partition").cast("string"))


def get_configured_feed(settings: Settings, *tables: str) -> Feed:
    """Return the CDC feed for `tables` from the file or Kafka source configured in `settings`."""
    topics = [settings.topic_prefix + table for table in tables]
    if settings.feed_path:
        return FileFeed(settings.feed_path, topics).paced_by(settings)
    if settings.kafka_servers:
        limit = settings.max_offsets_per_batch
        return KafkaFeed(settings.kafka_servers, topics, settings.start_from, limit)
    raise ValueError("no change feed: set --feed-path or --kafka-servers")
