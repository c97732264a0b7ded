-- uses: topic_readings
SELECT monitor_id, event_ms, patient_id, room, ecg_signal,
       max(event_ms) FILTER (abs(ecg_signal) > 2) OVER same AS last_spike_ms, count(*) OVER same AS readings
FROM topic_readings
WINDOW same AS (PARTITION BY monitor_id)
QUALIFY row_number() OVER (same ORDER BY event_ms, broker_ts, topic, partition_id, msg_offset) = readings
