-- uses: waveform_samples
SELECT monitor_id, event_ms, signal, count(*) OVER near AS neighbours, avg(signal) OVER near AS baseline,
       signal - baseline AS corrected
FROM waveform_samples
WINDOW near AS (PARTITION BY monitor_id ORDER BY event_ms RANGE BETWEEN 500 PRECEDING AND 500 FOLLOWING)
QUALIFY neighbours >= 50
