-- uses: archive_manifest, checksum_verify_job
WITH steps AS (
    SELECT layout, object_key, window_end_ms AS end_ms,
           lead(window_end_ms) OVER (PARTITION BY layout, object_key ORDER BY window_end_ms) AS next_ms
    FROM archive_manifest WHERE data_type = 'ecg_signal' AND object_key IS NOT NULL
), lost AS (
    SELECT DISTINCT file.object_name, if(contains(file.object_name, '/'), 'patient', 'monitor') AS layout,
           sidecar.object_key, sidecar.window_end_ms AS end_ms
    FROM checksum_verify_job AS file
    JOIN archive_manifest AS sidecar
      ON regexp_replace(sidecar.object_name, '(^|/)tmp/([^/]*)$', '\1\2') = file.object_name || '.md5'
    WHERE status = 'MISSING'
), holes AS (
    SELECT *, (next_ms - end_ms) // 60000 - 1 AS windows FROM steps
)
SELECT 'hole' AS finding, layout, object_key, end_ms + 60000 AS first_end_ms, end_ms + 60000 * windows AS last_end_ms,
       windows,
       (SELECT count(DISTINCT lost.end_ms) FROM lost
        WHERE lost.layout = holes.layout AND lost.object_key = holes.object_key
          AND lost.end_ms > holes.end_ms AND lost.end_ms < holes.next_ms) AS orphaned_sidecars,
       CAST(NULL AS VARCHAR) AS object_name
FROM holes WHERE windows > 0
UNION ALL
SELECT 'lost_file', layout, object_key, end_ms, end_ms, 1, 1, object_name FROM lost
