-- uses: usable_readings
WITH measured AS (
    SELECT monitor_id, FLOOR_MS(event_ms, 1000) AS second_ms, avg(signal) AS signal, count(*) AS readings
    FROM usable_readings GROUP BY ALL
), gaps AS (
    SELECT *, lead(second_ms) OVER onward - second_ms AS gap, lead(signal) OVER onward - signal AS rise
    FROM measured WINDOW onward AS (PARTITION BY monitor_id ORDER BY second_ms)
)
SELECT * FROM measured
UNION ALL
SELECT monitor_id, second_ms + step, signal + rise * step / gap, 0
FROM (SELECT *, unnest(range(1000, gap, 1000)) AS step FROM gaps WHERE gap <= 10000)
