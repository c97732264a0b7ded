-- The intensive-care readings, with the event time reached before a restart and at the end.
-- uses: icu_readings
SELECT *, max(event_ms) FILTER (before_restart) OVER () AS reached_ms, max(event_ms) OVER () AS final_ms
FROM (SELECT *, arrival_ms < epoch_ms(TIMESTAMP '2024-03-08 06:00:05') AS before_restart FROM icu_readings)
