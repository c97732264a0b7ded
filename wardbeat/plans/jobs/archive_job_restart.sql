-- uses: restarted_readings
SELECT patient_id || '/' || patient_id || '_' || window_end || '.parquet' AS object_name, patient_id, window_end,
       count(*) AS row_count, run_no
FROM (
    SELECT *, STAMP(minute_ms + 60000) AS window_end, CASE WHEN minute_ms + 60000 <= reached_ms THEN 1 ELSE 2 END AS run_no
    FROM restarted_readings
)
WHERE (before_restart OR run_no = 2) AND minute_ms + 60000 <= final_ms
GROUP BY patient_id, window_end, run_no
