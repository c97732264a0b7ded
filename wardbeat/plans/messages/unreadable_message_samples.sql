-- uses: opened_messages
SELECT topic, partition_id, msg_offset, unreadable AS rule,
       CASE WHEN text IS NULL THEN left(lower(hex(msg_value)), 100) ELSE left(text, 200) END AS "sample",
       octet_length(msg_value) AS value_bytes
FROM opened_messages
WHERE unreadable IN ('not_utf8', 'not_json')
