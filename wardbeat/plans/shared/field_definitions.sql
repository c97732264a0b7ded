-- The definitions in every field list that a message or schema file has.
-- uses: opened_messages, file_field_lists
SELECT *, coalesce(STRING_OF(field_key), STRING_OF(name_key)) AS name, STRING_OF(type_key) AS declared_type
FROM (
    SELECT field_list, place, json_type(item) = 'OBJECT' AS is_object,
           MEMBER(item, 'field') AS field_key, MEMBER(item, 'name') AS name_key,
           MEMBER(item, 'type') AS type_key, MEMBER(item, 'optional') AS optional_key
    FROM (
        SELECT field_list, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM (
            SELECT field_list, json_extract(field_list, '$[*]') AS items
            FROM (SELECT field_list FROM opened_messages UNION SELECT field_list FROM file_field_lists)
        )
    )
)
