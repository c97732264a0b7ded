-- uses: message_findings
WITH hourly AS (
    SELECT topic, partition_id, msg_offset, block IS NOT NULL AND payload IS NOT NULL AS is_envelope,
           FLOOR_MS(arrival_ms, 3600000) AS hour_ms, count(*) OVER (PARTITION BY topic, hour_ms) AS in_hour
    FROM opened_messages
), found AS (
    SELECT hourly.*, rule, severity FROM hourly JOIN message_findings USING (topic, partition_id, msg_offset)
    UNION ALL
    SELECT *, 'envelope', 'INFO' FROM hourly WHERE is_envelope
    UNION ALL
    SELECT *, 'field_keys_ok', 'INFO' FROM hourly
    ANTI JOIN (SELECT * FROM message_findings WHERE rule IN ('unexpected', 'name_key'))
    USING (topic, partition_id, msg_offset)
    WHERE is_envelope
    UNION ALL
    SELECT *, 'clean', 'INFO' FROM hourly ANTI JOIN message_findings USING (topic, partition_id, msg_offset)
)
SELECT topic, hour_ms, rule, severity, count(*) AS findings, count(DISTINCT (partition_id, msg_offset)) AS messages,
       messages / in_hour AS message_share
FROM found
GROUP BY topic, hour_ms, rule, severity, in_hour
