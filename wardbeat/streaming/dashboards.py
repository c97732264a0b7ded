"""Stages that incrementally update small dashboard tables. They use no watermark, so late data is never dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    percentile_approx,
    pmod,
    struct,
    when,
)

from wardbeat.functions.signals import is_spike
from wardbeat.functions.times import HOUR_MS, arrival_ms, window_start
from wardbeat.operators.validation import (
    ANY_MESSAGE,
    summarize_finding_counts,
    count_findings,
)
from wardbeat.schemas import POSITION_COLUMNS
from wardbeat.sources.batch_tables import VersionedTable, day_bucket
from wardbeat.streaming.runner import StreamingJob

SLOW_DELIVERY_MS = 10_000

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_BOARD_BUCKETS = 8

_SCHEMAS = {
    "board": (
        "monitor_id string, newest struct<event_ms: bigint, broker_ts: timestamp, topic: string, partition_id: bigint, "
        "msg_offset: bigint, patient_id: string, room: string, ecg_signal: float>, "
        "last_spike_ms bigint, readings bigint"
    ),
    "quality": (
        "topic string, hour_ms bigint, rule string, severity string, findings bigint, messages bigint, "
        "message_share double"
    ),
    "delays": (
        "topic string, hour_ms bigint, readings bigint, over_10s bigint, p50_ms bigint, p95_ms bigint, p99_ms bigint"
    ),
}


def _table(spark: SparkSession, output: str, name: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/{name}", f"{_SCHEMAS[name]}, slot int", ["slot"]
    )


def _board_bucket() -> Column:
    return pmod(F.hash("monitor_id"), lit(_BOARD_BUCKETS))


def _merge_board(entries: DataFrame) -> DataFrame:
    merged = entries.groupBy("monitor_id").agg(
        F.max("newest").alias("newest"),
        F.max("last_spike_ms").alias("last_spike_ms"),
        F.sum("readings").alias("readings"),
    )
    return merged.withColumn("slot", _board_bucket())


def start_board(job: StreamingJob, readings: DataFrame) -> None:
    """Start tracking each monitor's latest reading by event time, last spike time and reading count."""
    table = _table(job.spark, job.output, "board")
    entries = readings.select(
        "monitor_id",
        struct(
            "event_ms",
            "broker_ts",
            *POSITION_COLUMNS,
            "patient_id",
            "room",
            "ecg_signal",
        ).alias("newest"),
        when(is_spike(), col("event_ms")).alias("last_spike_ms"),
        lit(1).alias("readings"),
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(_merge_board(batch), batch_id, _merge_board)

    job.start("board", entries.writeStream.foreachBatch(upsert_batch))


def read_board(spark: SparkSession, output: str) -> DataFrame:
    """Read the current ward board under `output`."""
    latest_columns = [
        f"newest.{name}" for name in ("event_ms", "patient_id", "room", "ecg_signal")
    ]
    return (
        _table(spark, output, "board")
        .current()
        .select("monitor_id", *latest_columns, "last_spike_ms", "readings")
    )


def _with_day_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", day_bucket("hour_ms"))


def start_quality_summary(job: StreamingJob, messages: DataFrame) -> None:
    """Start counting validation findings per topic, hour and rule."""
    table = _table(job.spark, job.output, "quality")

    def merge_counts(counts: DataFrame) -> DataFrame:
        return _with_day_bucket(summarize_finding_counts(counts))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(_with_day_bucket(count_findings(batch)), batch_id, merge_counts)

    job.start("quality", messages.writeStream.foreachBatch(upsert_batch))


def read_quality_summary(spark: SparkSession, output: str) -> DataFrame:
    """Read the current message quality summary under `output`."""
    return (
        _table(spark, output, "quality")
        .current()
        .where(col("rule") != ANY_MESSAGE)
        .drop("slot")
    )


def start_delay_percentiles(job: StreamingJob, readings: DataFrame) -> None:
    """Start tracking device-to-broker latency percentiles per topic and hour. State is a quantile sketch per group."""
    table = _table(job.spark, job.output, "delays")
    delay_ms = arrival_ms() - col("event_ms")
    percentiles = percentile_approx(delay_ms, [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY)
    hourly_stats = readings.groupBy(
        "topic", window_start(arrival_ms(), HOUR_MS).alias("hour_ms")
    ).agg(
        count("*").alias("readings"),
        count_if(delay_ms > SLOW_DELIVERY_MS).alias("over_10s"),
        *[
            percentiles[index].alias(name)
            for index, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
        ],
    )

    def select_max_count_rows(versions: DataFrame) -> DataFrame:
        max_count_row = max_by(struct("*"), "readings").alias("row")
        return versions.groupBy("topic", "hour_ms").agg(max_count_row).select("row.*")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(_with_day_bucket(batch), batch_id, select_max_count_rows)

    job.start(
        "delays",
        hourly_stats.writeStream.outputMode("update").foreachBatch(upsert_batch),
    )


def read_delay_percentiles(spark: SparkSession, output: str) -> DataFrame:
    """Read the current latency percentiles under `output`."""
    return _table(spark, output, "delays").current().drop("slot")
