WITH arrivals AS (
    SELECT *, epoch_us(broker_ts) AS arrival_us FROM ecg_messages WHERE topic = 'ICU_room'
), periods AS (
    SELECT topic, partition_id, FLOOR_MS(arrival_us, 5000000) + 5000000 AS due_us, max(msg_offset) AS last_offset
    FROM arrivals GROUP BY ALL
)
SELECT 'my_consumer_group' AS consumer_group, topic, partition_id,
       1 + max(last_offset) OVER (PARTITION BY topic, partition_id ORDER BY due_us) AS next_offset,
       make_timestamptz(due_us) AS committed_ts
FROM periods
