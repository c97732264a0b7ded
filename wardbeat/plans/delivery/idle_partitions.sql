WITH arrivals AS (
    SELECT topic, partition_id, epoch_us(broker_ts) // 1000 AS at_ms FROM ecg_messages
), pauses AS (
    SELECT topic, partition_id, at_ms AS last_ms, at_ms + 30000 AS idle_from_ms,
           lead(at_ms) OVER (PARTITION BY topic, partition_id ORDER BY at_ms) AS resumed_ms
    FROM (SELECT DISTINCT * FROM arrivals)
    QUALIFY coalesce(resumed_ms, max(at_ms) OVER (PARTITION BY topic)) > idle_from_ms
)
SELECT p.*, count(a.at_ms) AS other_messages
FROM pauses p
LEFT JOIN arrivals a ON a.topic = p.topic AND a.at_ms > idle_from_ms AND a.at_ms < coalesce(resumed_ms, 1e18)
GROUP BY ALL
