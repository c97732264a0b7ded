-- uses: usable_readings
WITH settings AS (
    SELECT *, CAST(unnest([1.5, 2.0, 2.5, 3.0, 3.5]) AS DOUBLE) AS threshold
    FROM (SELECT unnest([10, 60, 3600]) AS window_s)
), peaks AS (
    SELECT window_s, monitor_id, abs(max(signal)) AS signed, max(abs(signal)) AS magnitude
    FROM (SELECT *, unnest([10, 60, 3600]) AS window_s FROM usable_readings)
    GROUP BY window_s, monitor_id, FLOOR_MS(event_ms, window_s * 1000)
)
SELECT window_s, threshold, count(monitor_id) AS windows, count(*) FILTER (signed > threshold) AS signed_alerts,
       count(*) FILTER (magnitude > threshold) AS magnitude_alerts,
       count(DISTINCT monitor_id) FILTER (signed > threshold) AS monitors_alerted
FROM settings LEFT JOIN peaks USING (window_s)
GROUP BY ALL
