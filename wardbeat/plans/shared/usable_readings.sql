-- The lake rows that have a monitor, a time and a finite signal, with their 10-second window.
-- uses: timed_lake
SELECT *, CAST(ecg_signal AS DOUBLE) AS signal, FLOOR_MS(event_ms, 10000) AS start_ms
FROM timed_lake
WHERE monitor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(ecg_signal)
