WITH named AS (
    SELECT *, string_split(object_name, '/')[-1] AS file_name,
           regexp_extract(file_name, '(?s)^(.+)_((\d{4}-\d\d-\d\d)_(\d\d-\d\d-\d\d))\.parquet(?:\.md5)?$',
                          ['key', 'stamp', 'date', 'clock']) AS claim,
           claim['date'] || ' ' || replace(claim['clock'], '-', ':') AS end_text
    FROM archive_objects
)
SELECT object_name,
       CASE WHEN ends_with(object_name, '.parquet') THEN 'ecg_signal'
            WHEN ends_with(object_name, '.parquet.md5') THEN 'ecg_checksum'
            ELSE 'other' END AS data_type,
       CASE WHEN contains(object_name, '/') THEN 'patient' ELSE 'monitor' END AS layout,
       CASE WHEN window_end_ms IS NOT NULL THEN claim['key'] END AS object_key, window_end_ms,
       octet_length(object_bytes) AS size_bytes, md5(object_bytes) || '  ' || file_name AS md5_line,
       coalesce(tags.patient_id = object_key AND tags.timestamp_text = claim['stamp'] AND tags.data_type = data_type, false)
           AS tags_ok
FROM (SELECT *, TIME_MS(end_text) AS window_end_ms FROM named)
