-- uses: topic_readings
SELECT monitor_id, event_ms AS last_ms, event_ms + 30000 AS alert_ms, patient_id, ecg_signal AS last_signal
FROM topic_readings
QUALIFY alert_ms < coalesce(
    lead(event_ms) OVER (PARTITION BY monitor_id ORDER BY event_ms, topic, partition_id, msg_offset), max(event_ms) OVER ())
