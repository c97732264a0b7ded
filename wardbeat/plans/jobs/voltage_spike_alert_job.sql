-- uses: icu_readings
SELECT monitor_id, start_ms, start_ms + 10000 AS end_ms,
       first(patient_id ORDER BY event_ms, partition_id, msg_offset) AS patient_id,
       first(room ORDER BY event_ms, partition_id, msg_offset) AS room,
       'VOLTAGE_SPIKE' AS alert_type, CAST(max(ecg_signal) AS DOUBLE) AS max_ecg_signal
FROM icu_readings
WHERE start_ms + 10000 <= (SELECT max(event_ms) FROM icu_readings)
GROUP BY monitor_id, start_ms
HAVING abs(max(ecg_signal)) > 2
