-- The last definition of each name in a field list, with the JSON types that it accepts; null accepts all.
-- uses: field_definitions
SELECT field_list, name, coalesce(CAST(optional_key AS VARCHAR) = 'true', false) AS is_optional,
       CASE declared_type WHEN 'string' THEN ['VARCHAR']
                          WHEN 'int' THEN ['BIGINT', 'UBIGINT', 'BOOLEAN']
                          WHEN 'double' THEN ['BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'] END AS accepted
FROM field_definitions
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY field_list, name ORDER BY place DESC) = 1
