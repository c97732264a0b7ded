-- Each monitor's greatest signal per instant.
-- uses: usable_readings
SELECT monitor_id, event_ms, start_ms, max(ecg_signal) AS signal FROM usable_readings GROUP BY ALL
