-- Each schema file's field list.
SELECT file_name, MEMBER(document, 'fields') AS field_list
FROM (SELECT file_name, STRICT_JSON(file_text) AS document FROM schema_files)
