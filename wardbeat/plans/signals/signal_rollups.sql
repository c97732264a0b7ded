-- uses: usable_readings
SELECT window_s, monitor_id, FLOOR_MS(event_ms, window_s * 1000) AS start_ms, count(*) AS readings,
       min(ecg_signal) AS min_signal, max(ecg_signal) AS max_signal,
       avg(signal) AS mean_signal, stddev_pop(signal) AS stddev_signal,
       first(ecg_signal ORDER BY event_ms, signal) AS first_signal,
       last(ecg_signal ORDER BY event_ms, signal) AS last_signal
FROM (SELECT * EXCLUDE (start_ms), unnest([10, 60, 3600, 86400]) AS window_s FROM usable_readings)
GROUP BY ALL
