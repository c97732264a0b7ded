-- uses: topic_readings
SELECT patient_id, start_ms, start_ms + 60000 AS end_ms, count(*) AS readings,
       min(ecg_signal) AS min_signal, max(ecg_signal) AS max_signal, avg(ecg_signal) AS mean_signal,
       count(*) FILTER (abs(ecg_signal) > 2) AS spike_readings, count(*) FILTER (ecg_signal = 0) AS flat_readings
FROM (SELECT patient_id, ecg_signal, start_ms - unnest(range(6)) * 10000 AS start_ms FROM topic_readings)
WHERE start_ms + 60000 <= (SELECT max(event_ms) FROM topic_readings)
GROUP BY patient_id, start_ms
