-- uses: field_definitions
WITH signatures AS (
    SELECT field_list, string_agg(array_to_string(
               [CASE WHEN json_type(part) IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(part, '$') ELSE '' END
                FOR part IN [field_key, name_key, type_key, optional_key]], ':'), ',' ORDER BY place) AS signature
    FROM field_definitions GROUP BY field_list HAVING bool_and(is_object)
    UNION ALL
    SELECT CAST('[]' AS JSON), ''
), known AS (
    SELECT signature, min(file_name) AS file_name FROM file_field_lists JOIN signatures USING (field_list) GROUP BY ALL
)
SELECT STRING_OF(monitor) AS monitor_id, signature, file_name, count(*) AS messages,
       min(arrival_ms) AS first_seen_ms, max(arrival_ms) AS last_seen_ms
FROM (SELECT *, MEMBER(payload, 'monitor_id') AS monitor FROM opened_messages)
JOIN signatures USING (field_list)
LEFT JOIN known USING (signature)
WHERE json_type(monitor) = 'VARCHAR'
GROUP BY ALL
