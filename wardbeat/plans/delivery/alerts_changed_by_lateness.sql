-- uses: marked_readings
SELECT *, CASE WHEN abs(max_all) > 2 AND max_all = max_timely THEN 'same'
               WHEN abs(max_all) > 2 AND abs(max_timely) > 2 THEN 'changed'
               WHEN abs(max_all) > 2 THEN 'lost'
               ELSE 'spurious' END AS outcome
FROM (
    SELECT monitor_id, start_ms, CAST(max(ecg_signal) AS DOUBLE) AS max_all,
           CAST(max(ecg_signal) FILTER (mark_ms IS NULL OR start_ms + 10000 > mark_ms) AS DOUBLE) AS max_timely
    FROM marked_readings WHERE topic = 'ICU_room' GROUP BY ALL
)
WHERE abs(max_all) > 2 OR abs(max_timely) > 2
