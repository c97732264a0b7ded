-- uses: usable_readings
WITH instants AS (
    SELECT monitor_id, event_ms, bool_and(signal = 0) AS is_flat, min(patient_id) AS patient_id
    FROM usable_readings GROUP BY monitor_id, event_ms
), marked AS (
    SELECT *, lag(is_flat) OVER onward AND event_ms - lag(event_ms) OVER onward <= 5000 AS continues
    FROM instants WINDOW onward AS (PARTITION BY monitor_id ORDER BY event_ms)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY monitor_id ORDER BY event_ms) AS run
    FROM marked WHERE is_flat
)
SELECT monitor_id, min(event_ms) AS first_ms, max(event_ms) AS last_ms, count(*) AS instants,
       first(patient_id ORDER BY event_ms) AS patient_id
FROM numbered
GROUP BY monitor_id, run
HAVING last_ms - first_ms >= 4000
