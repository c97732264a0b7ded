-- uses: timed_lake
SELECT monitor_id, count(*) AS readings,
       count(*) FILTER (coalesce(patient_id, '') = '') AS no_patient,
       count(*) FILTER (coalesce(room, '') NOT IN ('ICU', 'ICC')) AS unknown_room,
       count(*) FILTER (event_ms IS NULL) AS bad_time,
       count(*) FILTER (event_ms < epoch_ms(TIMESTAMP '2020-01-01')) AS reset_clock,
       count(*) FILTER (ecg_signal IS NULL OR NOT isfinite(ecg_signal)) AS bad_signal,
       count(*) FILTER (coalesce(lead, '') = '') AS no_lead,
       count(*) FILTER (coalesce(sampling_rate, 0) <= 0) AS bad_rate,
       count(*) - count(DISTINCT (patient_id, room, timestamp_text, ecg_signal, lead, sampling_rate)) AS repeated_rows
FROM timed_lake
GROUP BY ALL
