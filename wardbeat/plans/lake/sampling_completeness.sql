-- uses: usable_readings
WITH hourly AS (
    SELECT *, FLOOR_MS(event_ms, 3600000) AS hour_ms FROM usable_readings
), rates AS (
    SELECT monitor_id, hour_ms, last(sampling_rate ORDER BY uses, sampling_rate) AS declared_rate
    FROM (SELECT monitor_id, hour_ms, sampling_rate, count(*) AS uses FROM hourly WHERE sampling_rate > 0 GROUP BY ALL)
    GROUP BY ALL
), gaps AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY monitor_id, hour_ms ORDER BY event_ms) AS gap
    FROM (SELECT DISTINCT monitor_id, hour_ms, event_ms FROM hourly)
)
SELECT monitor_id, hour_ms, count(*) AS samples, count(DISTINCT FLOOR_MS(event_ms, 1000)) AS active_seconds,
       declared_rate, samples / (declared_rate * active_seconds) AS completeness,
       median(gap) AS median_gap_ms, max(gap) AS longest_gap_ms
FROM gaps LEFT JOIN rates USING (monitor_id, hour_ms)
GROUP BY monitor_id, hour_ms, declared_rate
