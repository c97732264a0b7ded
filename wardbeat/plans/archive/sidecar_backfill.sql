SELECT f.object_name, f.object_name || '.md5' AS sidecar_name,
       CASE WHEN misplaced.object_name IS NULL THEN 'created' ELSE 'restored' END AS action,
       coalesce(misplaced.object_bytes,
                encode(md5(f.object_bytes) || '  ' || string_split(f.object_name, '/')[-1] || chr(10))) AS sidecar_bytes
FROM archive_objects f
LEFT JOIN archive_objects misplaced ON misplaced.object_name = regexp_replace(f.object_name, '([^/]+)$', 'tmp/\1.md5')
WHERE ends_with(f.object_name, '.parquet') AND f.object_name || '.md5' NOT IN (SELECT object_name FROM archive_objects)
