-- uses: message_findings
SELECT topic, partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS holes, CAST(coalesce(sum(step - 1), 0) AS BIGINT) AS missing_offsets,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (rule IS NULL) AS processed, max(msg_offset) FILTER (rule IS NULL) AS last_processed_offset
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS step
    FROM ecg_messages
)
LEFT JOIN (SELECT * FROM message_findings WHERE rule IN ('null_value', 'not_utf8', 'not_json', 'unexpected'))
USING (topic, partition_id, msg_offset)
GROUP BY ALL
