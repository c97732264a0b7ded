-- What the publisher sends, without the JSON text, whose spelling is free.
SELECT reading_id, room || '_room' AS topic, monitor_id, patient_id, room, created, ecg_signal, lead, sampling_rate
FROM gateway_readings
WHERE regexp_full_match(room, '[A-Za-z0-9._-]+') AND (ecg_signal IS NULL OR isfinite(ecg_signal))
