"""Start, monitor and stop the streaming queries that make up a job."""

import json
import logging
import threading
from collections.abc import Callable
from contextlib import suppress
from copy import copy
from types import TracebackType
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from wardbeat import storage
from wardbeat.session import default_settings, is_local

log = logging.getLogger(__name__)

_LAST_EVENT_TIMEOUT_S = 30

# Use RocksDB with changelog checkpointing so that state size is not limited by heap size or upload time.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Session windows are shuffled by key only. Merging them before the shuffle reduces skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_LOCAL_DEFAULTS = {
    # Without Hadoop's native library, the default manager spawns a shell for every rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # With an isolated class loader, each stream would recompile all its code and start its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}


class JobFailedError(RuntimeError):
    """Raised when a stage of a streaming job fails, with the stage's exception as the cause."""


class _LateDataListener(StreamingQueryListener):
    """Logs and stores, for every batch of the watched stages, for how many windows it dropped late data."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._starting = threading.Lock()
        self._folders: dict[str, str] = {}
        self._ended: dict[str, threading.Event] = {}

    def start(self, writer: DataStreamWriter, metrics_dir: str) -> StreamingQuery:
        """Start a stage and monitor it from its first batch."""
        with self._starting:
            query = writer.start()
            self._folders[query.runId], self._ended[query.runId] = (
                metrics_dir,
                threading.Event(),
            )
        return query

    def await_last_events(self) -> None:
        """Wait until all listener events from the stopped stages have been processed."""
        for terminated in self._ended.values():
            terminated.wait(_LAST_EVENT_TIMEOUT_S)

    def total(self, query: StreamingQuery) -> int:
        """Return the sum of the persisted counts across all runs of a stage."""
        metrics_dir = self._folders[query.runId]
        if not storage.exists(self._spark, metrics_dir):
            return 0
        return (
            self._spark.read.schema("windows bigint")
            .json(metrics_dir)
            .groupBy()
            .sum()
            .first()[0]
            or 0
        )

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing; there is no late data to record at startup."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Persist the count keyed by batch ID, so that a replayed batch is counted only once."""
        progress = event.progress
        with self._starting:
            metrics_dir = self._folders.get(str(progress.runId))
        if metrics_dir and (
            window_count := sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
        ):
            path = f"{metrics_dir}/{progress.batchId}.json"
            log.warning(
                "dropped late data for %d windows that had already closed, see %s",
                window_count,
                path,
            )
            with suppress(FileExistsError):
                storage.publish_text(
                    self._spark,
                    path,
                    json.dumps({"batch_id": progress.batchId, "windows": window_count}),
                )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Signal that the stage's final event has been received."""
        with self._starting:
            if terminated := self._ended.get(str(event.runId)):
                terminated.set()


class StreamingJob:
    """A group of streaming queries (stages) that share an output directory, each with its own checkpoint in it.

    Use it as a context manager, which blocks on exit until all stages terminate. Without `trigger_interval`, stages
    process the available data and stop; with one, such as '2 seconds', they run until stopped. If any stage fails,
    the others are stopped and `JobFailedError` is raised. Otherwise the `on_closing` callbacks run on exit.
    """

    def __init__(
        self, spark: SparkSession, output: str, trigger_interval: str | None = None
    ) -> None:
        self.spark = spark
        self.output = output
        self.trigger_interval = trigger_interval
        self.stages: dict[str, StreamingQuery] = {}
        self.on_closing: list[Callable[[], None]] = []
        self._late_data = _LateDataListener(spark)

    def __enter__(self) -> Self:
        self.spark.streams.addListener(self._late_data)
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        try:
            if error is None:
                self._await_stages()
        finally:
            self.stop()
            self._late_data.await_last_events()
            self.spark.streams.removeListener(self._late_data)
        if error is None:
            for callback in self.on_closing:
                callback()

    def section(self, output: str) -> Self:
        """Return a view of this job with a different output directory, for running the same stages more than once."""
        view = copy(self)
        view.output = output
        return view

    def has_progress(self, stage: str) -> bool:
        """Return whether the stage has checkpointed offsets from a previous run."""
        return any(
            map(
                str.isdigit,
                storage.list_names(self.spark, f"{self._checkpoint(stage)}/offsets"),
            )
        )

    def start(self, stage: str, writer: DataStreamWriter) -> None:
        """Start a stage, resuming from its checkpoint if it has one."""
        defaults = dict(_STATE_DEFAULTS)
        if is_local(self.spark):
            defaults |= _LOCAL_DEFAULTS
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        trigger = (
            {"processingTime": self.trigger_interval}
            if self.trigger_interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self._checkpoint(stage)).trigger(
            **trigger
        )
        with default_settings(self.spark, defaults):
            self.stages[f"{self.output}/{stage}"] = self._late_data.start(
                writer, f"{self.output}/late_data/{stage}"
            )

    def append(self, stage: str, df: DataFrame, *partition_by: str) -> None:
        """Start a stage that appends a stream, exactly once, to the Parquet table `<output>/<stage>`."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.output}/{stage}"
        )
        self.start(stage, writer.partitionBy(*partition_by) if partition_by else writer)

    def finish_backlog(self) -> None:
        """Wait for the started stages so that downstream ones see complete input. No-op with a trigger interval."""
        if self.trigger_interval is None:
            self._await_stages()

    def stop(self) -> None:
        """Stop all stages, keeping their checkpoints."""
        for query in self.stages.values():
            if query.isActive:
                query.stop()

    def late_groups(self) -> dict[str, int]:
        """For each stage that has ever dropped late data, how many of its groups were affected.

        The count of each such batch is stored as JSON in `<output>/late_data/<stage>`.
        """
        counts = {
            name: self._late_data.total(query) for name, query in self.stages.items()
        }
        return {name: count for name, count in counts.items() if count}

    def _checkpoint(self, stage: str) -> str:
        return f"{self.output}/checkpoints/{stage}"

    def _await_stages(self) -> None:
        while True:
            active_queries = [query for query in self.stages.values() if query.isActive]
            for name, query in self.stages.items():
                if error := query.exception():
                    raise JobFailedError(f"stage {name} failed") from error
            if not active_queries:
                return
            with suppress(StreamingQueryException):
                active_queries[0].awaitTermination(1)


def drain_to_table(df: DataFrame, output: str, table: str) -> DataFrame:
    """Append all available data from a stream to `<output>/<table>` and return the full table."""
    with StreamingJob(df.sparkSession, output) as job:
        job.append(table, df)
    return df.sparkSession.read.schema(df.schema).parquet(f"{output}/{table}")
