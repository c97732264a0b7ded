-- uses: alert_table_upsert
SELECT *, CAST(sum(alerts) OVER (
    PARTITION BY monitor_id ORDER BY hour_ms RANGE BETWEEN 23 * 3600000 PRECEDING AND CURRENT ROW) AS BIGINT) AS alerts_24h
FROM (
    SELECT monitor_id, FLOOR_MS(start_ms, 3600000) AS hour_ms, count(*) AS alerts,
           count(*) FILTER (max_ecg_signal < 0) AS negative_alerts, max(abs(max_ecg_signal)) AS peak_magnitude
    FROM alert_table_upsert GROUP BY ALL
)
