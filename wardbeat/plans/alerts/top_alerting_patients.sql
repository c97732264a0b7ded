-- uses: alert_table_upsert
WITH daily AS (
    SELECT UTC_DAY(start_ms) AS day, patient_id, count(*) AS alerts, max(abs(max_ecg_signal)) AS peak_magnitude
    FROM alert_table_upsert GROUP BY ALL
)
SELECT d.day,
       CAST(row_number() OVER (PARTITION BY d.day ORDER BY d.alerts DESC, d.peak_magnitude DESC, d.patient_id) AS INTEGER)
           AS place,
       d.patient_id, d.alerts, d.peak_magnitude, d.alerts / sum(d.alerts) OVER (PARTITION BY d.day) AS day_share,
       coalesce(eve.alerts, 0) AS previous_day_alerts
FROM daily d LEFT JOIN daily eve ON eve.day = d.day - 1 AND eve.patient_id = d.patient_id
QUALIFY place <= 10
