-- uses: marked_readings
WITH trials AS (
    SELECT *, unnest([0, 1, 5, 10, 30, 60, 300, 1800]) AS delay_s
    FROM (SELECT *, unnest([10, 60]) AS window_s FROM marked_readings)
)
SELECT topic, window_s, delay_s, count(*) AS readings, count(*) FILTER (is_dropped) AS dropped,
       count(*) FILTER (is_dropped AND abs(ecg_signal) > 2) AS dropped_spikes, dropped / readings AS dropped_share
FROM (SELECT *, FLOOR_MS(event_ms, window_s * 1000) + (window_s + delay_s) * 1000 <= mark_ms AS is_dropped FROM trials)
GROUP BY topic, window_s, delay_s
