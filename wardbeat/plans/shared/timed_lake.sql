-- Every lake row with its event time, which is null where the clock's text is no time.
SELECT *, TIME_MS(timestamp_text) AS event_ms FROM lake_readings
