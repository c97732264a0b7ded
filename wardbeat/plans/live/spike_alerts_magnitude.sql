-- uses: topic_readings
SELECT monitor_id, start_ms, start_ms + 10000 AS end_ms, CAST(max(abs(ecg_signal)) AS DOUBLE) AS peak_magnitude,
       count(*) FILTER (abs(ecg_signal) > 2) AS spike_readings, max(ecg_signal) BETWEEN -2 AND 2 AS missed_by_signed_rule
FROM topic_readings
WHERE start_ms + 10000 <= (SELECT max(event_ms) FROM topic_readings)
GROUP BY monitor_id, start_ms
HAVING peak_magnitude > 2
