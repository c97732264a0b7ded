-- uses: topic_readings, usable_readings
WITH baselines AS (
    SELECT monitor_id, baseline, median(abs(signal - baseline)) AS spread
    FROM usable_readings
    JOIN (SELECT monitor_id, median(signal) AS baseline FROM usable_readings GROUP BY ALL) USING (monitor_id)
    GROUP BY monitor_id, baseline
    HAVING count(*) >= 30 AND spread > 0
), means AS (
    SELECT monitor_id, start_ms, avg(ecg_signal) AS mean_signal FROM topic_readings
    WHERE start_ms + 10000 <= (SELECT max(event_ms) FROM topic_readings) GROUP BY ALL
)
SELECT *, (mean_signal - baseline) / spread AS score FROM means JOIN baselines USING (monitor_id) WHERE abs(score) > 6
