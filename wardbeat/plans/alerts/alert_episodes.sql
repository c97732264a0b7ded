-- uses: alert_table_upsert
WITH reached AS (
    SELECT *, abs(max_ecg_signal) AS magnitude, max(end_ms) OVER (
        PARTITION BY monitor_id, alert_type ORDER BY start_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM alert_table_upsert
), numbered AS (
    SELECT *, count(*) FILTER (CAST(start_ms AS HUGEINT) - reach > 60000) OVER (
        PARTITION BY monitor_id, alert_type ORDER BY start_ms) AS episode
    FROM reached
)
SELECT monitor_id, alert_type, min(start_ms) AS start_ms, max(end_ms) AS end_ms, count(*) AS alerts,
       max(magnitude) AS peak_magnitude, first(start_ms ORDER BY magnitude DESC, start_ms) AS peak_start_ms,
       first(patient_id ORDER BY start_ms) AS patient_id
FROM numbered
GROUP BY monitor_id, alert_type, episode
