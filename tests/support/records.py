"""Builders for small test inputs. All monitors, patients and readings are synthetic."""

import hashlib
import io
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbeat.functions.times import utc_ms
from wardbeat.schemas import (
    ALERT_TOPIC,
    ARCHIVE_SCHEMA,
    ICU_TOPIC,
    MESSAGE_SCHEMA,
    READING_FIELDS,
    TABLE_SCHEMAS,
)
from wardbeat.sources.tables import table_path
from wardbeat.sources.topics import TopicFolder

T0 = utc_ms("2024-03-08")
FIELD_LIST = [
    {
        "field": name,
        "type": {"ecg_signal": "double", "sampling_rate": "int32"}.get(name, "string"),
    }
    for name in READING_FIELDS
]


def ms_to_datetime(ms: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)


def format_timestamp(ms: int) -> str:
    return f"{ms_to_datetime(ms):%Y-%m-%d %H:%M:%S}"


def stamp(ms: int) -> str:
    return f"{ms_to_datetime(ms):%Y-%m-%d_%H-%M-%S}"


def payload(at_ms: int = 0, signal: object = 0.7, **changes: object) -> dict:
    """Build a reading payload with an event time `at_ms` milliseconds after `T0`."""
    return (
        dict(
            zip(READING_FIELDS, ("m1", "P1", "ICU", str(T0 + at_ms), signal, "II", 500))
        )
        | changes
    )


def envelope(
    content: object, fields: object = FIELD_LIST, kind: object = "struct"
) -> str:
    return json.dumps({"schema": {"type": kind, "fields": fields}, "payload": content})


def reading(at_ms: int = 0, signal: object = 0.7, **changes: object) -> str:
    return envelope(payload(at_ms, signal, **changes))


def alert(start_ms: int, peak: object = 2.5, **changes: object) -> str:
    base_payload = {
        "monitor_id": "m1",
        "alert_type": "VOLTAGE_SPIKE",
        "max_ecg_sinal": peak,
        "room": "P1",
    }
    return json.dumps(
        base_payload | {"start": start_ms, "end": start_ms + 10_000} | changes
    )


def message(
    offset: int,
    value: str | bytes | None,
    topic=ICU_TOPIC,
    partition=0,
    arrival_ms: float = T0,
) -> tuple:
    return (
        topic,
        partition,
        offset,
        ms_to_datetime(arrival_ms),
        None,
        value.encode() if isinstance(value, str) else value,
    )


def arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema=schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, ddl))


def messages(spark: SparkSession, values: Iterable[str | bytes | None]) -> DataFrame:
    """Build a DataFrame with one message per value and sequential offsets starting at 0."""
    return create_df(
        spark,
        [message(offset, value) for offset, value in enumerate(values)],
        MESSAGE_SCHEMA,
    )


def write_table(data_dir: str | Path, name: str, rows: Iterable[Sequence]) -> None:
    pq.write_table(
        arrow_table(rows, TABLE_SCHEMAS[name]), table_path(str(data_dir), name)
    )


def parquet_bytes(rows: Iterable[Sequence], ddl: str = ARCHIVE_SCHEMA) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(arrow_table(rows, ddl), buffer)
    return buffer.getvalue()


def sidecar_for(name: str, content: bytes) -> bytes:
    return f"{hashlib.md5(content).hexdigest()}  {name.rpartition('/')[2]}\n".encode()


def minute_file_rows(minute: int, readings: int = 1) -> list[tuple]:
    """Build bucket object rows for patient P1's file ending `minute` minutes after `T0` and its checksum sidecar."""
    end_ms = T0 + 60_000 * minute
    name = f"P1/P1_{stamp(end_ms)}.parquet"
    content = parquet_bytes([payload(60_000 * minute - 1).values()] * readings)
    return [
        (name, ms_to_datetime(end_ms), content, None),
        (f"{name}.md5", ms_to_datetime(end_ms), sidecar_for(name, content), None),
    ]


class Feed:
    """A file-backed topic that tests append messages to between runs."""

    def __init__(
        self, spark: SparkSession, folder: Path, topic: str = ICU_TOPIC
    ) -> None:
        self.source = TopicFolder.create(spark, str(folder / "feed"))
        self._topic, self._sent = topic, 0

    @classmethod
    def of_alerts(cls, spark: SparkSession, folder: Path) -> "Feed":
        return cls(spark, folder, ALERT_TOPIC)

    def send(self, *values: str | bytes | None, **message_kwargs: object) -> None:
        message_kwargs = {"topic": self._topic} | message_kwargs
        rows = [
            message(offset, value, **message_kwargs)
            for offset, value in enumerate(values, self._sent)
        ]
        staging_path = Path(self.source.path, f"_{self._sent}")
        pq.write_table(arrow_table(rows, MESSAGE_SCHEMA), staging_path)
        staging_path.rename(staging_path.with_name(f"{self._sent}.parquet"))
        self._sent += len(rows)


def delete_last_commit(output: str, stage: str) -> None:
    """Delete a stage's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(output, "checkpoints", stage, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
