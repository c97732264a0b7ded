-- uses: waveform_samples
SELECT monitor_id, start_ms, count(*) AS samples,
       2 * sqrt(sum(y * cos(50 * turn)) ** 2 + sum(y * sin(50 * turn)) ** 2) / samples AS amplitude_50hz,
       2 * sqrt(sum(y * cos(60 * turn)) ** 2 + sum(y * sin(60 * turn)) ** 2) / samples AS amplitude_60hz,
       amplitude_50hz > 0.03 OR amplitude_60hz > 0.03 AS interference
FROM (
    SELECT *, signal - avg(signal) OVER (PARTITION BY monitor_id, start_ms) AS y,
           2 * pi() * (event_ms - start_ms) / 1000 AS turn
    FROM waveform_samples
)
GROUP BY monitor_id, start_ms
HAVING samples >= 250
