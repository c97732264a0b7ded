-- The readings on the room topics, with their 10-second window and their minute.
-- uses: judged_messages
SELECT topic, partition_id, msg_offset, broker_ts, arrival_ms,
       monitor_id, patient_id, room, created, ecg_signal, lead, sampling_rate, event_ms,
       FLOOR_MS(event_ms, 10000) AS start_ms, FLOOR_MS(event_ms, 60000) AS minute_ms
FROM judged_messages
WHERE reason IS NULL
