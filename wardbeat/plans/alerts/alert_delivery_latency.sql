-- uses: alert_table_sink_job
WITH alerts AS (
    SELECT monitor_id, start_ms, min(epoch_us(broker_ts) // 1000 - end_ms) AS latency_ms, count(*) AS deliveries
    FROM alert_table_sink_job JOIN alert_messages USING (topic, partition_id, msg_offset)
    GROUP BY monitor_id, alert_type, start_ms
)
SELECT monitor_id, UTC_DAY(start_ms) AS day, count(*) AS alerts,
       count(*) FILTER (deliveries > 1) AS resent_alerts, count(*) FILTER (latency_ms > 10000) AS slow_alerts,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM alerts
GROUP BY ALL
