-- uses: topic_readings
WITH delays AS (
    SELECT monitor_id, arrival_ms // 3600000 AS hour_no,
           CASE WHEN abs(arrival_ms - event_ms) <= 3600000 THEN arrival_ms - event_ms END AS delay
    FROM topic_readings
), trends AS (
    SELECT monitor_id, count(least_delay) AS hours,
           CASE WHEN count(least_delay) > 1 THEN regr_slope(least_delay, hour_no) END AS drift_ms_per_hour
    FROM (SELECT monitor_id, hour_no, min(delay) AS least_delay FROM delays GROUP BY ALL)
    GROUP BY monitor_id
)
SELECT monitor_id, count(*) AS readings, count(*) - count(delay) AS reset_readings, median(delay) AS median_delay_ms,
       hours, drift_ms_per_hour
FROM delays JOIN trends USING (monitor_id)
GROUP BY ALL
