-- uses: usable_readings
SELECT monitor_id, UTC_DAY(event_ms) AS day, count(*) FILTER (stays_raw) AS raw_readings,
       count(DISTINCT minute_ms) FILTER (NOT stays_raw) AS summaries, count(*) FILTER (NOT stays_raw) AS summarised_readings,
       min(ecg_signal) AS min_signal, max(ecg_signal) AS max_signal, avg(signal) AS mean_signal
FROM (
    SELECT *, FLOOR_MS(event_ms, 60000) AS minute_ms,
           minute_ms >= epoch_ms(TIMESTAMP '2024-03-05')
           OR max(abs(signal)) OVER (PARTITION BY monitor_id, minute_ms) > 2 AS stays_raw
    FROM usable_readings
)
GROUP BY ALL
