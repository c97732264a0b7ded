-- uses: message_findings, committed_positions
WITH per_message AS (
    SELECT topic, partition_id, msg_offset, count(*) AS found FROM message_findings GROUP BY ALL
), resumed AS (
    SELECT *, coalesce(msg_offset >= committed_offset, true) AS is_read
    FROM ecg_messages
    LEFT JOIN (SELECT * FROM committed_positions WHERE consumer_group = 'validation') USING (topic, partition_id)
    LEFT JOIN per_message USING (topic, partition_id, msg_offset)
)
SELECT topic, partition_id, committed_offset AS resumed_from,
       count(*) FILTER (is_read) AS messages, count(found) FILTER (is_read) AS flagged,
       CAST(coalesce(sum(found) FILTER (is_read), 0) AS BIGINT) AS findings,
       coalesce(max(msg_offset) FILTER (is_read) + 1, committed_offset) AS next_offset
FROM resumed
GROUP BY topic, partition_id, committed_offset
