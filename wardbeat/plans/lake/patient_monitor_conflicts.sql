-- uses: timed_lake
WITH reports AS (
    SELECT DISTINCT patient_id, monitor_id, FLOOR_MS(event_ms, 10000) AS start_ms
    FROM timed_lake WHERE monitor_id <> '' AND patient_id <> ''
)
SELECT patient_id, a.monitor_id AS monitor_a, b.monitor_id AS monitor_b, count(*) AS windows,
       min(start_ms) AS first_start_ms, max(start_ms) AS last_start_ms
FROM reports a JOIN reports b USING (patient_id, start_ms)
WHERE a.monitor_id < b.monitor_id
GROUP BY ALL
