WITH files AS (
    SELECT object_name, md5(object_bytes) AS actual_md5 FROM archive_objects WHERE ends_with(object_name, '.parquet')
), sidecars AS (
    SELECT regexp_replace(left(o.object_name, -4), '(^|/)tmp/([^/]*)$', '\1\2') AS owner,
           try(decode(unhex(left(hex(object_bytes), 64)))) AS digest
    FROM archive_objects o WHERE ends_with(o.object_name, '.parquet.md5')
    QUALIFY row_number() OVER (PARTITION BY owner ORDER BY modified_ts DESC, o.object_name) = 1
)
SELECT coalesce(object_name, owner) AS object_name,
       CASE WHEN actual_md5 IS NULL THEN 'MISSING'
            WHEN owner IS NULL THEN 'NEW'
            WHEN lower(digest) = actual_md5 THEN 'OK'
            ELSE 'CHANGED' END AS status,
       CASE WHEN regexp_full_match(digest, '[0-9a-fA-F]{32}') THEN lower(digest) END AS expected_md5, actual_md5
FROM files FULL JOIN sidecars ON object_name = owner
