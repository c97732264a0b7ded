-- uses: judged_messages
SELECT topic, partition_id, msg_offset, reason, CASE WHEN reason = 'missing_field' THEN first_absent END AS field_name,
       octet_length(msg_value) AS value_bytes
FROM judged_messages
WHERE reason IS NOT NULL
