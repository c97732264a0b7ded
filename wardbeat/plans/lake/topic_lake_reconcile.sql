-- uses: topic_readings, usable_readings
WITH compared AS (
    SELECT * FROM (SELECT DISTINCT monitor_id, event_ms, ecg_signal, true AS sent FROM topic_readings)
    FULL JOIN (SELECT DISTINCT monitor_id, event_ms, ecg_signal, true AS stored FROM usable_readings)
    USING (monitor_id, event_ms, ecg_signal)
), minutes AS (
    SELECT monitor_id, FLOOR_MS(event_ms, 60000) AS minute_ms, count(sent) AS topic_readings, count(stored) AS lake_readings,
           count(*) - count(stored) AS missing_in_lake, count(*) - count(sent) AS only_in_lake
    FROM compared GROUP BY ALL
)
SELECT *, CASE WHEN coalesce(minute_ms > (SELECT max(event_ms) FROM usable_readings), true) THEN 'pending'
               WHEN missing_in_lake = 0 THEN 'complete'
               WHEN lake_readings = 0 THEN 'absent'
               ELSE 'partial' END AS status
FROM minutes
WHERE topic_readings > 0
