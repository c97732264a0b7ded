-- uses: heartbeat_detection, waveform_samples
WITH stretches AS (
    SELECT monitor_id, event_ms AS beat_ms,
           count(*) FILTER (step > 200) OVER (PARTITION BY monitor_id ORDER BY event_ms) AS stretch
    FROM (SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY monitor_id ORDER BY event_ms) AS step FROM waveform_samples)
), timed AS (
    SELECT monitor_id, beat_ms, beat_ms - lag(beat_ms) OVER (PARTITION BY monitor_id, stretch ORDER BY beat_ms) AS rr_ms
    FROM heartbeat_detection JOIN stretches USING (monitor_id, beat_ms)
), rated AS (
    SELECT *, CASE WHEN rr_ms < 600 THEN 'tachycardia' WHEN rr_ms > 1000 THEN 'bradycardia' END AS rhythm
    FROM timed
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY beat_ms)
              - row_number() OVER (PARTITION BY monitor_id, rhythm ORDER BY beat_ms) AS run
    FROM rated
)
SELECT monitor_id, rhythm, min(beat_ms) AS first_ms, max(beat_ms) AS last_ms, count(*) AS beats,
       60000 * (beats - 1) / (last_ms - first_ms) AS heart_rate_bpm
FROM numbered
WHERE rhythm IS NOT NULL
GROUP BY monitor_id, rhythm, run
HAVING beats >= 5
