-- uses: timed_lake
SELECT row_number() OVER (
           ORDER BY event_ms, monitor_id NULLS LAST, lead NULLS LAST, ecg_signal, sampling_rate NULLS LAST) AS sample_no,
       event_ms, monitor_id, lead, ecg_signal, sampling_rate
FROM timed_lake
WHERE patient_id = 'P0000077' AND isfinite(ecg_signal)
  AND event_ms >= epoch_ms(TIMESTAMP '2024-03-02') AND event_ms < epoch_ms(TIMESTAMP '2024-03-06')
