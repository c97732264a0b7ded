"""Alerting with a watermark that follows the slowest active partition and ignores idle ones.

Spark's watermark follows the fastest partition, so a lagging partition, or one monitor whose clock runs ahead,
causes readings to be treated as late. Here the watermark is based on the minimum of the active partitions' maximum
event times. A partition is idle once its latest arrival lags the latest overall by more than the idle timeout (30
seconds by default). `withWatermark` can't express this, so each batch saves a state snapshot for the next: its open
windows, with the watermark and per-partition timestamps as metadata.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from wardbeat.functions.signals import is_spike
from wardbeat.functions.times import arrival_ms, window_end
from wardbeat.operators.decode import (
    QUARANTINE_SCHEMA,
    decode_messages,
    select_quarantined,
    select_readings,
)
from wardbeat.operators.spikes import ALERT_SCHEMA, message_order, build_alerts
from wardbeat.schemas import PARTITION_COLUMNS
from wardbeat.settings import DEFAULT_SETTINGS, IDLE_AFTER_MS, WardSettings
from wardbeat.sources.batch_tables import BatchTable, SnapshotStore
from wardbeat.sources.topics import Topics
from wardbeat.storage import cached
from wardbeat.streaming.alerting import (
    alert_log,
    alert_topic_folder,
    log_and_publish_alerts,
)
from wardbeat.streaming.group_commits import GroupCommits
from wardbeat.streaming.runner import StreamingJob

log = logging.getLogger(__name__)

_WINDOWS_SCHEMA = (
    "monitor_id string, end_ms bigint, peak float, "
    "first struct<event_ms: bigint, partition_id: bigint, msg_offset: bigint, patient_id: string, room: string>"
)
_MIN_TIMESTAMP_MS = -(1 << 62)

# Maps each partition to (max event time, max arrival time). Like stream offsets, this is one entry per partition.
Clocks = dict[str, tuple[int, int]]


def timed_alert_log(spark: SparkSession, output: str) -> BatchTable:
    """Return the `alert_log` under `output`, extended with the watermark_ms that closed each alert's window."""
    return replace(
        alert_log(spark, output), schema=f"{ALERT_SCHEMA}, watermark_ms bigint"
    )


def _min_active_event_ms(partition_times: Clocks, idle_timeout_ms: int) -> int:
    max_arrival_ms = max(
        (arrived_ms for _, arrived_ms in partition_times.values()), default=0
    )
    active_times = [
        event_ms
        for event_ms, arrived_ms in partition_times.values()
        if arrived_ms >= max_arrival_ms - idle_timeout_ms
    ]
    return min(active_times, default=_MIN_TIMESTAMP_MS)


def start_idle_aware_alerting(
    job: StreamingJob,
    messages: DataFrame,
    settings: WardSettings = DEFAULT_SETTINGS,
    destination: Topics | None = None,
    idle_timeout_ms: int = IDLE_AFTER_MS,
    commits: GroupCommits | None = None,
) -> None:
    """Start decoding a stream of messages and raising alerts, in a single stage to minimize latency."""
    spark, output = job.spark, job.output
    state = SnapshotStore(spark, f"{output}/open_windows", _WINDOWS_SCHEMA)
    quarantine = BatchTable(spark, f"{output}/undecodable", QUARANTINE_SCHEMA)
    destination = destination or alert_topic_folder(spark, output)
    end_ms = col("end_ms")

    def close_windows(readings: DataFrame, batch_id: int) -> None:
        prev_watermark_ms, partition_times = state.table.note(batch_id - 1) or (
            _MIN_TIMESTAMP_MS,
            {},
        )
        readings = readings.withColumn(
            "end_ms", window_end("event_ms", settings.alert_window_ms)
        )
        partition_stats = readings.groupBy(*PARTITION_COLUMNS).agg(
            count_if(end_ms <= prev_watermark_ms),
            F.max("event_ms"),
            F.max(arrival_ms()),
        )
        for topic, partition_id, late_count, *max_times in partition_stats.collect():
            partition = f"{topic}-{partition_id}"
            partition_times[partition] = tuple(
                map(max, max_times, partition_times.get(partition, max_times))
            )
            if late_count:
                log.warning(
                    "batch %d dropped %d readings of %s whose windows had closed",
                    batch_id,
                    late_count,
                    partition,
                )
        watermark_ms = max(
            prev_watermark_ms,
            _min_active_event_ms(partition_times, idle_timeout_ms)
            - settings.lateness_ms,
        )
        log.info("batch %d closes the windows that end by %d", batch_id, watermark_ms)

        incoming = readings.select(
            "monitor_id",
            end_ms,
            col("ecg_signal").alias("peak"),
            message_order().alias("first"),
        )
        pending = (
            state.before(batch_id)
            .unionByName(incoming)
            .where(end_ms > prev_watermark_ms)
        )
        merged = pending.groupBy(end_ms, "monitor_id").agg(
            F.max("peak").alias("peak"), F.min("first").alias("first")
        )
        next_state = merged.where(
            (end_ms > watermark_ms) | is_spike("peak", settings.threshold)
        )
        closed_windows = state.save(
            next_state, batch_id, (watermark_ms, partition_times)
        ).where(end_ms <= watermark_ms)
        if watermark_ms > prev_watermark_ms:
            time_columns = {
                "start_ms": end_ms - settings.alert_window_ms,
                "watermark_ms": lit(watermark_ms).cast("bigint"),
            }
            alerts = build_alerts(
                closed_windows.withColumns(time_columns),
                settings.threshold,
                "watermark_ms",
            )
            log_and_publish_alerts(
                alerts, batch_id, timed_alert_log(spark, output), destination
            )

    def process_batch(decoded: DataFrame, batch_id: int) -> None:
        with cached(decoded):
            close_windows(select_readings(decoded), batch_id)
            quarantine.write(select_quarantined(decoded), batch_id)
            if commits:
                commits.record(decoded, batch_id)

    job.start(
        "idle_aware_alerts",
        decode_messages(messages).writeStream.foreachBatch(process_batch),
    )
