"""Column names and schemas of the records exchanged between jobs."""

ICU_TOPIC = "ICU_room"
ALERT_TOPIC = "ecg_signal_alert"
ROOM_TOPIC_SUFFIX = "_room"

# Composite key that identifies a message.
POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
PARTITION_COLUMNS = POSITION_COLUMNS[:2]

# The seven fields of a reading, with the types declared in its envelope.
READING_TYPES = {
    "monitor_id": "string",
    "patient_id": "string",
    "room": "string",
    "created": "string",
    "ecg_signal": "double",
    "lead": "string",
    "sampling_rate": "int32",
}
READING_FIELDS = tuple(READING_TYPES)

# Alert wire format, in field order: (JSON key, declared type, source alert column). Existing consumers
# depend on the misspelled `max_ecg_sinal` key, and on `room` containing the patient ID.
WIRE_FIELDS = (
    ("monitor_id", "string", "monitor_id"),
    ("alert_type", "string", "alert_type"),
    ("max_ecg_sinal", "double", "max_ecg_signal"),
    ("room", "string", "patient_id"),
    ("start", "int64", "start_ms"),
    ("end", "int64", "end_ms"),
)

# Each store uses a different column name for the raw device timestamp string.
ARCHIVE_COLUMNS = (
    "monitor_id",
    "patient_id",
    "room",
    "timestamp",
    "ecg_signal",
    "lead",
    "sampling_rate",
)
LAKE_COLUMNS = (
    "monitor_id",
    "patient_id",
    "room",
    "timestamp_text",
    "ecg_signal",
    "lead",
    "sampling_rate",
)


def reading_schema(
    time_column: str, signal_type: str = "float", rate_type: str = "int"
) -> str:
    """Return the schema of a reading as a DDL string."""
    return (
        f"monitor_id string, patient_id string, room string, {time_column} string, "
        f"ecg_signal {signal_type}, lead string, sampling_rate {rate_type}"
    )


ARCHIVE_SCHEMA = reading_schema("timestamp")
LAKE_SCHEMA = reading_schema("timestamp_text")
PAYLOAD_SCHEMA = reading_schema("created", signal_type="double")

POSITION_SCHEMA = "topic string, partition_id bigint, msg_offset bigint"
MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, broker_ts timestamp, msg_key binary, msg_value binary"
)
MESSAGE_COLUMNS = (*POSITION_COLUMNS, "broker_ts", "msg_key", "msg_value")

OBJECT_SCHEMA = (
    "object_name string, modified_ts timestamp, object_bytes binary, "
    "tags struct<patient_id: string, timestamp_text: string, data_type: string>"
)

TABLE_SCHEMAS = {
    "ecg_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "lake_readings": LAKE_SCHEMA,
    "gateway_readings": f"reading_id bigint, {PAYLOAD_SCHEMA}",
    "archive_objects": OBJECT_SCHEMA,
    "consumer_commits": (
        "consumer_group string, topic string, partition_id bigint, next_offset bigint, committed_ts timestamp"
    ),
    "window_reviews": "review_id bigint, monitor_id string, start_ms bigint, verdict string, reviewed_ts timestamp",
    "schema_files": "file_name string, file_text string",
}
