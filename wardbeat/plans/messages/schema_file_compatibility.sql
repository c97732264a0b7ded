-- uses: payload_entries, declared_fields
WITH usable AS (
    SELECT file_name, field_list,
           coalesce(string_agg(name || ' ' || CASE WHEN declared_type = 'int32' THEN 'int'
                                                   WHEN declared_type = 'int64' THEN 'bigint'
                                                   WHEN declared_type IN ('double', 'int', 'boolean') THEN declared_type
                                                   ELSE 'string' END, ', ' ORDER BY place), '') AS row_schema
    FROM file_field_lists JOIN field_definitions USING (field_list)
    GROUP BY file_name, field_list
    HAVING bool_and(is_object)
), trials AS (
    SELECT topic, partition_id, msg_offset, unnest((SELECT list(DISTINCT field_list) FROM usable)) AS field_list
    FROM opened_messages WHERE json_type(payload) = 'OBJECT'
), found AS (
    SELECT field_list, (topic, partition_id, msg_offset) AS message, 'tested' AS rule FROM trials
    UNION ALL
    SELECT field_list, (topic, partition_id, msg_offset), CASE WHEN kind IS NULL THEN 'missing' ELSE 'mistyped' END
    FROM trials JOIN declared_fields USING (field_list)
    LEFT JOIN payload_entries USING (topic, partition_id, msg_offset, name)
    WHERE (kind IS NULL AND NOT is_optional) OR NOT list_contains(accepted, kind)
    UNION ALL
    SELECT field_list, (topic, partition_id, msg_offset), 'extra'
    FROM trials JOIN payload_entries USING (topic, partition_id, msg_offset)
    ANTI JOIN declared_fields USING (field_list, name)
), counts AS (
    SELECT file_name, row_schema, count(DISTINCT message) AS payloads,
           payloads - count(DISTINCT message) FILTER (rule <> 'tested') AS conforming,
           count(DISTINCT message) FILTER (rule = 'missing') AS missing_required,
           count(DISTINCT message) FILTER (rule = 'mistyped') AS wrong_type,
           count(DISTINCT message) FILTER (rule = 'extra') AS extra_field
    FROM usable LEFT JOIN found USING (field_list)
    GROUP BY file_name, row_schema
)
SELECT * EXCLUDE (file_text) FROM schema_files LEFT JOIN counts USING (file_name)
