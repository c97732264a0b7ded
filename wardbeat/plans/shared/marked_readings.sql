-- Each reading with the greatest event time earlier in its partition.
-- uses: topic_readings
SELECT *, max(event_ms) OVER (
    PARTITION BY topic, partition_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_ms
FROM topic_readings
