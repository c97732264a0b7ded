-- uses: usable_readings
SELECT monitor_id, start_ms, start_ms + 10000 AS end_ms,
       first(patient_id ORDER BY event_ms, patient_id NULLS LAST, room NULLS LAST) AS patient_id,
       first(room ORDER BY event_ms, patient_id NULLS LAST, room NULLS LAST) AS room,
       'VOLTAGE_SPIKE' AS alert_type, max(signal) AS max_ecg_signal, count(*) AS readings
FROM usable_readings
GROUP BY monitor_id, start_ms
HAVING abs(max(signal)) > 2
