-- uses: usable_readings
SELECT monitor_id, start_ms, start_ms + 10000 AS end_ms, count(*) AS readings, median(signal) AS median_signal,
       sum(abs(signal - previous)) AS line_length, max(abs(signal - previous)) AS largest_step,
       count(*) FILTER (previous <= 2 AND signal > 2) AS upward_crossings
FROM (
    SELECT *, lag(signal) OVER (PARTITION BY monitor_id, start_ms ORDER BY event_ms, signal) AS previous
    FROM usable_readings
)
GROUP BY monitor_id, start_ms
HAVING count(*) >= 2
