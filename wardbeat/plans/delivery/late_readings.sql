-- uses: marked_readings
SELECT topic, partition_id, msg_offset, monitor_id, event_ms, mark_ms - event_ms AS behind_ms,
       start_ms + 10000 <= mark_ms AS misses_alert_window, minute_ms + 60000 <= mark_ms AS misses_archive_window
FROM marked_readings
WHERE event_ms < mark_ms
