-- uses: restarted_readings
SELECT monitor_id, start_ms, start_ms + 10000 AS end_ms,
       first(patient_id ORDER BY event_ms, partition_id, msg_offset) AS patient_id,
       CAST(max(ecg_signal) AS DOUBLE) AS max_ecg_signal, run_no
FROM (SELECT *, CASE WHEN start_ms + 10000 <= reached_ms THEN 1 ELSE 2 END AS run_no FROM restarted_readings)
WHERE (before_restart OR run_no = 2) AND start_ms + 10000 <= final_ms
GROUP BY monitor_id, start_ms, run_no
HAVING abs(max(ecg_signal)) > 2
