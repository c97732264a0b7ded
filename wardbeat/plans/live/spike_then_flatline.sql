-- uses: topic_readings
SELECT DISTINCT spike.monitor_id, spike.event_ms AS spike_ms, spike.ecg_signal AS spike_signal,
       flat.event_ms AS flat_ms, flat.event_ms - spike.event_ms AS gap_ms
FROM topic_readings spike JOIN topic_readings flat USING (monitor_id)
WHERE abs(spike.ecg_signal) > 2 AND flat.ecg_signal = 0 AND flat.event_ms - spike.event_ms BETWEEN 1 AND 10000
