-- The patient archive's listing without the digests, which depend on the writer.
-- uses: icu_readings
SELECT patient_id || '/' || patient_id || '_' || window_end || '.parquet' AS object_name, patient_id, window_end,
       object_name || '.md5' AS sidecar_name, count(*) AS row_count,
       min(ecg_signal) AS min_signal, max(ecg_signal) AS max_signal, 'ecg_signal' AS data_type
FROM (SELECT *, STAMP(minute_ms + 60000) AS window_end FROM icu_readings)
WHERE minute_ms + 60000 <= (SELECT max(event_ms) FROM icu_readings)
GROUP BY patient_id, window_end
