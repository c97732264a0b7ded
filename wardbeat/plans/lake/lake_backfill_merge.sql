-- uses: timed_lake
WITH winners AS (
    SELECT monitor_id, event_ms, arg_max(signal, reading_id) AS new_signal
    FROM (SELECT *, TRY_CAST(ecg_signal AS FLOAT) AS signal, TIME_MS(created) AS event_ms FROM gateway_readings)
    WHERE isfinite(signal) GROUP BY ALL
), stored AS (
    SELECT monitor_id, event_ms, count(*) AS old_rows, sum(ecg_signal) FILTER (isfinite(ecg_signal)) AS old_sum
    FROM timed_lake GROUP BY ALL
)
SELECT monitor_id, UTC_DAY(event_ms) AS day,
       CAST(sum(CASE WHEN new_signal IS NULL THEN old_rows ELSE 1 END) AS BIGINT) AS readings,
       sum(coalesce(new_signal, old_sum, 0)) AS signal_sum,
       count(new_signal) FILTER (old_rows IS NULL) AS inserted, count(new_signal) FILTER (old_rows > 0) AS updated,
       CAST(coalesce(sum(old_rows) FILTER (new_signal IS NOT NULL), 0) AS BIGINT) AS replaced_rows
FROM stored FULL JOIN winners USING (monitor_id, event_ms)
WHERE monitor_id IS NOT NULL AND event_ms IS NOT NULL
GROUP BY ALL
