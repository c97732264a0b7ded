"""Run validation, alerting and archiving for every room's topic in a single ward-wide job.

Event times from one room must never close another room's windows, but a Spark stream has one global watermark.
Instead, a single stage tracks per-topic watermarks for any number of topics: it keeps the readings of open windows
as state between batches, and closes windows by joining against each topic's maximum event time.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from wardbeat import storage
from wardbeat.functions.columns import sum_or_zero
from wardbeat.functions.times import window_end
from wardbeat.operators.decode import (
    QUARANTINE_SCHEMA,
    READING_SCHEMA,
    decode_messages,
    select_quarantined,
    select_readings,
)
from wardbeat.operators.joins import attach, size_in_bytes
from wardbeat.operators.spikes import ALERT_SCHEMA, message_order, build_alerts
from wardbeat.settings import DEFAULT_SETTINGS, WardSettings
from wardbeat.sources.archive import BY_PATIENT
from wardbeat.sources.batch_tables import BatchTable, SnapshotStore
from wardbeat.sources.topics import Topics
from wardbeat.streaming.alerting import (
    alert_log,
    alert_topic_folder,
    log_and_publish_alerts,
)
from wardbeat.streaming.archiving import window_archive, with_object_columns
from wardbeat.streaming.group_commits import GroupCommits
from wardbeat.streaming.runner import StreamingJob
from wardbeat.streaming.validating import start_validation, violations

_COUNTS = (
    "decoded",
    "quarantined",
    "findings",
    "alerts",
    "archive_objects",
    "archived_readings",
    "pending_readings",
)

# A topic's watermark before (`closed_ms`) and after (`watermark_ms`) a batch. Windows that end by then are closed.
_PROGRESS_SCHEMA = "topic string, decoded bigint, closed_ms bigint, watermark_ms bigint"
_MIN_TIMESTAMP_MS = -(1 << 62)


class WardWindowStage:
    """The stage that decodes messages, raises alerts and archives readings, with its tables under `output`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: WardSettings = DEFAULT_SETTINGS,
    ) -> None:
        self._spark = spark
        self._output = output
        self._settings = settings
        self.quarantine = BatchTable(spark, f"{output}/undecodable", QUARANTINE_SCHEMA)
        self.progress = BatchTable(
            spark, f"{output}/topic_progress", _PROGRESS_SCHEMA, keeps_empty=True
        )
        self.alerts = replace(
            alert_log(spark, output), schema=f"{ALERT_SCHEMA}, topic string"
        )
        self.archive = window_archive(
            spark, output, replace(BY_PATIENT, scope=("topic",))
        )
        self._open = SnapshotStore(
            spark, f"{output}/open_readings", f"{READING_SCHEMA}, is_pending boolean"
        )

    def start(
        self,
        job: StreamingJob,
        messages: DataFrame,
        destination: Topics,
        commits: GroupCommits | None,
    ) -> None:
        """Start the stage on a stream of messages."""

        def process_batch(decoded: DataFrame, batch_id: int) -> None:
            with storage.cached(decoded):
                self.quarantine.write(select_quarantined(decoded), batch_id)
                self._close_windows(
                    self._with_clocks(select_readings(decoded), batch_id),
                    batch_id,
                    destination,
                )
                if commits:
                    commits.record(decoded, batch_id)

        job.start(
            "alerts_and_archive",
            decode_messages(messages).writeStream.foreachBatch(process_batch),
        )

    def _with_clocks(self, new_readings: DataFrame, batch_id: int) -> DataFrame:
        """Add per-topic watermarks to the buffered and new readings. A topic's latest reading always stays in state."""
        buffered_readings = self._open.before(batch_id).select(
            *new_readings.columns, lit(False).alias("is_new")
        )
        readings = buffered_readings.union(new_readings.withColumn("is_new", lit(True)))
        row_watermark = col("event_ms") - self._settings.lateness_ms
        progress = readings.groupBy("topic").agg(
            count_if("is_new").alias("decoded"),
            F.max(
                when(col("is_new"), _MIN_TIMESTAMP_MS).otherwise(row_watermark)
            ).alias("closed_ms"),
            F.max(row_watermark).alias("watermark_ms"),
        )
        self.progress.write(progress, batch_id)
        progress = self.progress.read_batch(batch_id)
        return attach(readings, progress, ["topic"], "inner", size_in_bytes(progress))

    def _close_windows(
        self, readings: DataFrame, batch_id: int, destination: Topics
    ) -> None:
        alert_ms = self._settings.alert_window_ms
        archive_ms = self._settings.archive_window_ms

        def is_open(window_ms: int) -> Column:
            return window_end("event_ms", window_ms) > col("watermark_ms")

        def select_newly_closed(window_ms: int) -> DataFrame:
            end_ms = window_end("event_ms", window_ms)
            newly_closed = readings.where(
                (end_ms > col("closed_ms")) & ~is_open(window_ms)
            )
            return newly_closed.withColumns(
                {"start_ms": end_ms - window_ms, "end_ms": end_ms}
            )

        windows = select_newly_closed(alert_ms).groupBy(
            "start_ms", "end_ms", "monitor_id", "topic"
        )
        windows = windows.agg(
            F.max("ecg_signal").alias("peak"), F.min(message_order()).alias("first")
        )
        log_and_publish_alerts(
            build_alerts(windows, self._settings.threshold, "topic"),
            batch_id,
            self.alerts,
            destination,
        )
        self.archive.write(
            with_object_columns(select_newly_closed(archive_ms)), batch_id
        )
        open_readings = readings.where(is_open(archive_ms) | is_open(alert_ms))
        self._open.save(
            open_readings.withColumn("is_pending", is_open(archive_ms)).hint(
                "rebalance"
            ),
            batch_id,
        )

    def tallies(self) -> list[DataFrame]:
        """Return one DataFrame of counts per table, to be summed by topic."""
        one = lit(1)
        objects = self.archive.objects().withColumnRenamed(
            "row_count", "archived_readings"
        )
        return [
            self.progress.read().select("topic", "decoded"),
            self.quarantine.read().select("topic", one.alias("quarantined")),
            violations(self._spark, self._output).select(
                "topic", one.alias("findings")
            ),
            self.alerts.read().select("topic", one.alias("alerts")),
            objects.select("topic", one.alias("archive_objects"), "archived_readings"),
            self._open.before()
            .where("is_pending")
            .select("topic", one.alias("pending_readings")),
        ]


def _load_topic_assignments(
    spark: SparkSession, output: str
) -> dict[str, list[str] | None]:
    """Map each output directory to the job's topic list (None for all topics) at the time the directory was added."""
    topic_lists_dir = f"{output}/checkpoints/topic_lists"
    return {
        f"{output}/added/{version}" if version else output: json.loads(
            storage.read_text(spark, f"{topic_lists_dir}/{version}")
        )
        for version in range(
            sum(map(str.isdigit, storage.list_names(spark, topic_lists_dir)))
        )
    }


def _extend_topic_assignments(
    spark: SparkSession, output: str, topics: Sequence[str] | None
) -> None:
    """Register added topics. They need their own checkpoints, as existing ones also mark other topics as consumed."""
    if topics is not None and (
        isinstance(topics, str) or not topics or not all(topics)
    ):
        raise ValueError(f"topics must be a list of topic names, not {topics!r}")
    topics = topics and sorted(set(topics))
    topic_history = list(_load_topic_assignments(spark, output).values())
    assigned_topics = topic_history[-1] if topic_history else []
    if topics == assigned_topics:
        return
    if assigned_topics is None or (topics and not set(assigned_topics) <= set(topics)):
        raise ValueError(
            f"the job at {output} serves {assigned_topics or 'all topics'}; topics can be added, but not dropped"
        )
    storage.publish_text(
        spark,
        f"{output}/checkpoints/topic_lists/{len(topic_history)}",
        json.dumps(topics),
    )


def run_ward(
    spark: SparkSession,
    source: Topics,
    output: str,
    topics: Sequence[str] | None = None,
    settings: WardSettings = DEFAULT_SETTINGS,
    alert_destination: Topics | None = None,
    trigger_interval: str | None = None,
    commits_of: Callable[[StreamingJob], GroupCommits | None] = lambda job: None,
) -> DataFrame:
    """Run all stages for `topics`, or all current and future source topics, and return `reconcile_message_counts`.

    Invalid settings raise ValueError before anything is written, and a failed stage raises `JobFailedError`. A rerun
    with the same `output` resumes from its checkpoints; newly added topics are read from the beginning and written to
    `<output>/added/<n>`. `commits_of` returns the `GroupCommits`, if any, for each of these directories.
    """
    _extend_topic_assignments(spark, output, topics)
    destination = alert_destination or alert_topic_folder(spark, output)
    assigned_topics = []
    with StreamingJob(spark, output, trigger_interval) as job:
        for output_dir, topic_list in _load_topic_assignments(spark, output).items():
            sub_job, messages = job.section(output_dir), source.stream(
                topic_list
            ).where(~col("topic").isin(assigned_topics))
            start_validation(sub_job, messages)
            WardWindowStage(spark, output_dir, settings).start(
                sub_job, messages, destination, commits_of(sub_job)
            )
            assigned_topics = topic_list
    return reconcile_message_counts(spark, output)


def reconcile_message_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return per-topic message counts by outcome, computed from the tables written by the job at `output`.

    Decoded readings that are neither archived nor pending arrived late, after their window had closed.
    """
    count_dfs = [
        df
        for output_dir in _load_topic_assignments(spark, output)
        for df in WardWindowStage(spark, output_dir).tallies()
    ]
    counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    totals = counts.groupBy("topic").agg(
        *[sum_or_zero(name).alias(name) for name in _COUNTS]
    )
    return totals.select(
        "topic", (col("decoded") + col("quarantined")).alias("messages"), *_COUNTS
    )
