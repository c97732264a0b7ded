-- The validator's findings on all topics.
-- uses: opened_messages, payload_entries, field_definitions, declared_fields
WITH judged AS (
    SELECT topic, partition_id, msg_offset, field_list, block_type,
           CASE WHEN unreadable IS NOT NULL THEN unreadable
                WHEN block IS NULL OR payload IS NULL THEN 'plain_json'
                WHEN json_type(block) <> 'OBJECT' OR json_type(payload) <> 'OBJECT' OR json_type(field_list) <> 'ARRAY'
                     OR field_list IN (SELECT field_list FROM field_definitions WHERE NOT is_object)
                THEN 'unexpected' END AS sole_rule
    FROM opened_messages
), sound AS (
    SELECT * FROM judged WHERE sole_rule IS NULL
), misnamed AS (
    SELECT field_list, arg_min(coalesce(name, ''), place) AS name
    FROM field_definitions WHERE name_key IS NOT NULL AND field_key IS NULL GROUP BY ALL
), found AS (
    SELECT topic, partition_id, msg_offset, sole_rule AS rule, '' AS field_name FROM judged WHERE sole_rule IS NOT NULL
    UNION ALL
    SELECT topic, partition_id, msg_offset, 'not_struct', '' FROM sound
    WHERE STRING_OF(block_type) IS DISTINCT FROM 'struct'
    UNION ALL
    SELECT topic, partition_id, msg_offset, 'name_key', name FROM sound JOIN misnamed USING (field_list)
    UNION ALL
    SELECT topic, partition_id, msg_offset,
           CASE WHEN kind IS NOT NULL THEN 'wrong_type'
                WHEN is_optional THEN 'missing_optional'
                ELSE 'missing_required' END, name
    FROM sound JOIN declared_fields USING (field_list)
    LEFT JOIN payload_entries USING (topic, partition_id, msg_offset, name)
    WHERE kind IS NULL OR NOT list_contains(accepted, kind)
    UNION ALL
    SELECT topic, partition_id, msg_offset, 'extra_field', name
    FROM sound JOIN payload_entries USING (topic, partition_id, msg_offset)
    ANTI JOIN declared_fields USING (field_list, name)
)
SELECT *, CASE WHEN rule IN ('null_value', 'missing_optional') THEN 'INFO'
               WHEN rule IN ('not_utf8', 'not_json', 'unexpected', 'missing_required') THEN 'ERROR'
               WHEN rule = 'name_key' THEN 'CRITICAL'
               ELSE 'WARNING' END AS severity
FROM found
