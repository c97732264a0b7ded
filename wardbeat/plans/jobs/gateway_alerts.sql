-- The alerts in the gateway's readings. Any of a window's earliest readings may name its patient.
WITH readings AS (
    SELECT monitor_id, patient_id, lead, sampling_rate,
           TRY_CAST(ecg_signal AS FLOAT) AS signal, TIME_MS(created) AS event_ms
    FROM gateway_readings WHERE room = 'ICU'
), counted AS (
    SELECT *, FLOOR_MS(event_ms, 10000) AS start_ms FROM readings WHERE COLUMNS(*) IS NOT NULL AND isfinite(signal)
)
SELECT monitor_id, start_ms, start_ms + 10000 AS end_ms, 'VOLTAGE_SPIKE' AS alert_type,
       CAST(max(signal) AS DOUBLE) AS max_ecg_signal, list(patient_id) FILTER (event_ms = earliest_ms) AS patient_ids
FROM (SELECT *, min(event_ms) OVER (PARTITION BY monitor_id, start_ms) AS earliest_ms FROM counted)
WHERE start_ms + 10000 <= (SELECT max(event_ms) FROM counted)
GROUP BY monitor_id, start_ms
HAVING abs(max(signal)) > 2
