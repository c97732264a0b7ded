-- uses: committed_positions
SELECT consumer_group, topic, partition_id, committed_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (is_unread) AS unread_messages,
       coalesce(max(at_ms) - min(at_ms) FILTER (is_unread), 0) AS lag_ms,
       coalesce(max(rewinds), 0) AS rewinds, coalesce(committed_offset < min(msg_offset), false) AS expired
FROM (
    SELECT *, epoch_us(broker_ts) // 1000 AS at_ms, coalesce(msg_offset >= committed_offset, true) AS is_unread
    FROM ecg_messages
    JOIN (SELECT DISTINCT consumer_group, topic FROM consumer_commits) USING (topic)
    LEFT JOIN committed_positions USING (consumer_group, topic, partition_id)
)
GROUP BY consumer_group, topic, partition_id, committed_offset
