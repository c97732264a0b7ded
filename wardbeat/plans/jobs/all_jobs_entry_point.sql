-- uses: topic_readings, message_findings
WITH readings AS (
    SELECT *, max(event_ms) OVER (PARTITION BY topic) AS final_ms, minute_ms + 60000 <= final_ms AS is_archived
    FROM topic_readings
), spikes AS (
    SELECT topic FROM readings WHERE start_ms + 10000 <= final_ms
    GROUP BY topic, monitor_id, start_ms HAVING abs(max(ecg_signal)) > 2
)
SELECT topic, count(*) AS messages, count(*) - count(reason) AS decoded, count(reason) AS quarantined,
       (SELECT count(*) FROM message_findings f WHERE f.topic = m.topic) AS findings,
       (SELECT count(*) FROM spikes s WHERE s.topic = m.topic) AS alerts,
       (SELECT count(DISTINCT (r.patient_id, minute_ms)) FROM readings r WHERE r.topic = m.topic AND is_archived)
           AS archive_objects,
       (SELECT count(*) FROM readings r WHERE r.topic = m.topic AND is_archived) AS archived_readings,
       (SELECT count(*) FROM readings r WHERE r.topic = m.topic AND NOT is_archived) AS pending_readings
FROM judged_messages m
GROUP BY topic
