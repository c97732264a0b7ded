-- uses: timed_lake
SELECT monitor_id, UTC_DAY(event_ms) AS day, CAST(sum(stored) AS BIGINT) AS rows_before,
       CAST(sum(kept) AS BIGINT) AS rows_after, count(*) FILTER (kept > 1) AS conflicting_instants
FROM (
    SELECT monitor_id, event_ms, sum(copies) AS stored, count(*) AS kept
    FROM (SELECT monitor_id, event_ms, patient_id, lead, ecg_signal, count(*) AS copies FROM timed_lake GROUP BY ALL)
    WHERE monitor_id IS NOT NULL AND event_ms IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
