-- uses: alert_table_sink_job
SELECT if(start_ms < epoch_ms(TIMESTAMP '2024-02-21'), 'lake', 'database') AS store, monitor_id,
       count(*) AS alerts, count(DISTINCT start_ms) AS windows,
       min(start_ms) AS first_start_ms, max(start_ms) AS last_start_ms, max(max_ecg_signal) AS max_ecg_signal
FROM alert_table_sink_job
GROUP BY ALL
