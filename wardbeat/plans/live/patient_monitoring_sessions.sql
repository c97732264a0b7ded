-- uses: topic_readings
WITH paused AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY patient_id ORDER BY event_ms) AS pause FROM topic_readings
)
SELECT patient_id, min(event_ms) AS first_ms, max(event_ms) AS last_ms, count(*) AS readings,
       list_sort(list(DISTINCT monitor_id)) AS monitor_ids, max(abs(ecg_signal)) AS peak_magnitude
FROM (SELECT *, count(*) FILTER (pause > 60000) OVER (PARTITION BY patient_id ORDER BY event_ms) AS stretch FROM paused)
GROUP BY patient_id, stretch
HAVING last_ms + 60000 <= (SELECT max(event_ms) FROM topic_readings)
