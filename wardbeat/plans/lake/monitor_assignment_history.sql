-- uses: timed_lake
WITH instants AS (
    SELECT monitor_id, event_ms,
           min(translate(patient_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS patient_id
    FROM timed_lake WHERE monitor_id <> '' AND patient_id <> '' AND event_ms IS NOT NULL GROUP BY monitor_id, event_ms
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY event_ms)
              - row_number() OVER (PARTITION BY monitor_id, patient_id ORDER BY event_ms) AS run
    FROM instants
)
SELECT monitor_id, min(event_ms) AS valid_from_ms,
       lead(min(event_ms)) OVER (PARTITION BY monitor_id ORDER BY min(event_ms)) AS valid_to_ms,
       patient_id, max(event_ms) AS last_seen_ms, count(*) AS instants
FROM numbered
GROUP BY monitor_id, patient_id, run
