-- uses: waveform_samples
WITH beats AS (
    SELECT monitor_id, event_ms AS beat_ms, signal AS amplitude
    FROM waveform_samples
    WINDOW near AS (PARTITION BY monitor_id ORDER BY event_ms RANGE BETWEEN 200 PRECEDING AND 200 FOLLOWING),
           earlier AS (PARTITION BY monitor_id ORDER BY event_ms RANGE BETWEEN 200 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER near >= 40 AND signal = max(signal) OVER near
        AND coalesce(signal > max(signal) OVER earlier, true) AND signal - avg(signal) OVER near >= 0.5
)
SELECT * EXCLUDE (pause), CASE WHEN pause <= 2000 THEN pause END AS rr_ms
FROM (SELECT *, beat_ms - lag(beat_ms) OVER (PARTITION BY monitor_id ORDER BY beat_ms) AS pause FROM beats)
