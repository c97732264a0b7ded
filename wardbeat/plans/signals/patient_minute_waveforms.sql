-- uses: timed_lake
SELECT patient_id, lead, minute_ms, count(*) AS samples,
       list(CAST(event_ms - minute_ms AS INTEGER) ORDER BY event_ms) AS offsets_ms,
       list(ecg_signal ORDER BY event_ms, ecg_signal) AS signals
FROM (SELECT *, FLOOR_MS(event_ms, 60000) AS minute_ms FROM timed_lake)
WHERE patient_id IS NOT NULL AND lead IS NOT NULL AND event_ms IS NOT NULL AND isfinite(ecg_signal)
GROUP BY ALL
