-- uses: topic_readings
SELECT DISTINCT monitor_id, patient_id, room, created, ecg_signal, lead, sampling_rate, event_ms FROM topic_readings
