"""Start and await streaming queries, with one checkpoint per target table."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.operators.changes import get_applicable_changes, get_inserts
from cartlake.operators.envelopes import TIMING_FIELDS, change_log
from cartlake.operators.frames import create_empty_df
from cartlake.session import default_options, set_if_unset
from cartlake.sources.feeds import Feed
from cartlake.sources.files import ZSTD_OPTIONS, HadoopFileSystem
from cartlake.sources.lake import Lake
from cartlake.tables import TableSpec

# Each task writes to few output partitions, so use concurrent writers to avoid a sort. File sinks
# read this from the caller's session on every batch, not from the stream's clone, so it must stay
# set. They also read the compression level from that session rather than from the writer options.
_SINK_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "8", **ZSTD_OPTIONS}
_STREAM_OPTIONS = {
    # Late data is never dropped, so state is never evicted and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains `table` in a layer or area of the lake."""

    lake: Lake
    area: str
    table: str
    _ahead: list[StreamingQuery] = field(default_factory=list, init=False)

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    @property
    def checkpoint(self) -> str:
        return self.lake.checkpoint(self.area, self.table)

    def remember(self, name: str, value_factory: Callable[[], object]) -> object:
        """Return a JSON value computed on the job's first run and persisted in its checkpoint."""
        fs = HadoopFileSystem(self.spark, self.checkpoint)
        path = f"{self.checkpoint}/fixed/{name}.json"
        if not fs.exists(path):
            fs.write_once(path, json.dumps(value_factory()))
        return json.loads(fs.read_text(path))

    def run_ahead(self, writer: DataStreamWriter, checkpoint: str) -> None:
        """Run an upstream query that prepares this job's input.

        It runs alongside the job if a trigger interval is set, and to completion otherwise.
        """
        query = self._start(writer, checkpoint)
        if self.lake.settings.trigger:
            self._ahead.append(query)
        else:
            await_all(query)

    def read(self, feed: Feed) -> DataFrame:
        return feed.stream(self)

    def read_changes(
        self, feed: Feed, spec: TableSpec, keep: Sequence[str] = ()
    ) -> DataFrame:
        return get_applicable_changes(
            change_log(self.read(feed), spec, TIMING_FIELDS), spec, keep
        )

    def read_inserts(
        self, feed: Feed, spec: TableSpec, keep: Sequence[str] = ()
    ) -> DataFrame:
        return get_inserts(change_log(self.read(feed), spec, TIMING_FIELDS), spec, keep)

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append `df` to the job's table with exactly-once semantics."""
        writer = self.lake.log(self.area, self.table).writer(df)
        return self.start(
            writer.option("maxRecordsPerFile", self.lake.settings.rows_per_file)
        )

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch's new or updated rows and its batch ID.

        After a failure, the last batch is replayed with the same ID. `process_batch` must either
        be idempotent or store the ID with its output and skip batches it has already applied.
        """
        spark = self.spark

        def process_with_qualified_id(batch_df: DataFrame, epoch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # AQE is disabled in a stateful stream's session. The union rebinds the batch to our
            # session, where skew join optimization applies.
            process_batch(
                create_empty_df(spark, batch_df.schema).union(batch_df),
                f"{query_id}/{epoch_id}",
            )

        return self.start(
            df.writeStream.outputMode("update").foreachBatch(process_with_qualified_id)
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        query = self._start(
            writer.queryName(f"{self.area}.{self.table}"), self.checkpoint
        )
        return _DependentQuery(query, self._ahead) if self._ahead else query

    def _start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        interval = self.lake.settings.trigger
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        set_if_unset(self.spark, _SINK_OPTIONS)
        with default_options(self.spark, _STREAM_OPTIONS):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


class _DependentQuery(StreamingQuery):
    """A query that propagates its upstream queries' failures and stops them when it is stopped."""

    def __init__(
        self, query: StreamingQuery, upstream_queries: Sequence[StreamingQuery]
    ):
        super().__init__(query._jsq)
        self._ahead = upstream_queries

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        for query in self._ahead:
            if failure := query.exception():
                raise failure
        return super().awaitTermination(timeout)

    def processAllAvailable(self) -> None:
        for query in self._ahead:
            query.processAllAvailable()
        super().processAllAvailable()

    def stop(self) -> None:
        super().stop()
        for query in self._ahead:
            query.stop()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and re-raise."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
