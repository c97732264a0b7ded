-- uses: payload_entries, declared_fields
SELECT topic, name AS field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, count(*) - count(is_optional) AS undeclared,
       min(arrival_ms) AS first_seen_ms, max(arrival_ms) AS last_seen_ms
FROM payload_entries
JOIN opened_messages USING (topic, partition_id, msg_offset, arrival_ms)
LEFT JOIN declared_fields USING (field_list, name)
GROUP BY ALL
