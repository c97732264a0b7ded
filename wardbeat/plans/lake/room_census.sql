-- uses: timed_lake
WITH cleaned AS (
    SELECT nullif(translate(trim(COLUMNS(['room', 'patient_id', 'monitor_id']), ' '),
                            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''),
           FLOOR_MS(event_ms, 3600000) AS hour_ms, FLOOR_MS(event_ms, 60000) AS minute_ms
    FROM timed_lake WHERE event_ms IS NOT NULL
), peaks AS (
    SELECT room, hour_ms, max(present) AS peak_patients, first(minute_ms ORDER BY present DESC, minute_ms) AS peak_minute_ms
    FROM (SELECT room, hour_ms, minute_ms, count(DISTINCT patient_id) AS present FROM cleaned GROUP BY ALL)
    GROUP BY ALL
)
SELECT room, hour_ms, count(*) AS readings, count(DISTINCT patient_id) AS patients,
       count(DISTINCT monitor_id) AS monitors, peak_patients, peak_minute_ms
FROM cleaned JOIN peaks USING (room, hour_ms)
GROUP BY ALL
