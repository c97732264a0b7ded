-- uses: icu_readings
SELECT monitor_id || '_' || STAMP(minute_ms + 60000) || '.parquet' AS object_name,
       monitor_id, patient_id, room, created AS "timestamp", ecg_signal, lead, sampling_rate
FROM icu_readings
WHERE minute_ms + 60000 <= (SELECT max(event_ms) FROM icu_readings)
