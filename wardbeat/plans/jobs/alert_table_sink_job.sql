WITH documents AS (
    SELECT *, STRICT_JSON(text) AS document FROM (SELECT *, try(decode(msg_value)) AS text FROM alert_messages)
), members AS (
    SELECT topic, partition_id, msg_offset,
           MEMBER(body, 'monitor_id') AS monitor, MEMBER(body, 'alert_type') AS kind, MEMBER(body, 'room') AS room,
           MEMBER(body, 'max_ecg_sinal') AS peak, MEMBER(body, 'start') AS opens, MEMBER(body, 'end') AS closes
    FROM (SELECT *, coalesce(MEMBER(document, 'payload'), document) AS body FROM documents)
), typed AS (
    SELECT topic, partition_id, msg_offset,
           STRING_OF(monitor) AS monitor_id, STRING_OF(kind) AS alert_type, STRING_OF(room) AS patient_id,
           CASE WHEN json_type(peak) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(peak AS DOUBLE) END AS max_ecg_signal,
           CASE WHEN json_type(opens) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(opens AS BIGINT) END AS start_ms,
           CASE WHEN json_type(closes) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(closes AS BIGINT) END AS end_ms
    FROM members
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL AND isfinite(max_ecg_signal)
