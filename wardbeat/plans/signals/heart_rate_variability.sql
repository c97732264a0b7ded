-- uses: heartbeat_detection
SELECT monitor_id, FLOOR_MS(beat_ms, 300000) AS start_ms, count(*) AS intervals, 60000 / avg(rr_ms) AS heart_rate_bpm,
       stddev_samp(rr_ms) AS sdnn_ms, sqrt(avg(change * change)) AS rmssd_ms, avg(CAST(abs(change) > 50 AS INTEGER)) AS pnn50
FROM (SELECT *, rr_ms - lag(rr_ms) OVER (PARTITION BY monitor_id ORDER BY beat_ms) AS change FROM heartbeat_detection)
WHERE rr_ms IS NOT NULL
GROUP BY ALL
