-- uses: spike_alerts_backfill
SELECT monitor_id, start_ms,
       list(offset_ms ORDER BY offset_ms, ecg_signal) AS offsets_ms,
       list(ecg_signal ORDER BY offset_ms, ecg_signal) AS signals,
       count(*) FILTER (offset_ms < 0) AS samples_before, count(*) FILTER (offset_ms >= 10000) AS samples_after
FROM (
    SELECT DISTINCT a.monitor_id, a.start_ms, CAST(event_ms - a.start_ms AS INTEGER) AS offset_ms, ecg_signal
    FROM spike_alerts_backfill a
    JOIN usable_readings r
      ON r.monitor_id = a.monitor_id AND event_ms >= a.start_ms - 30000 AND event_ms < a.start_ms + 40000
)
GROUP BY ALL
