WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT patient_id, monitor_id FROM lake_readings WHERE monitor_id <> '' AND patient_id <> ''
), reached AS (
    SELECT patient_id, patient_id AS origin FROM links
    UNION
    SELECT b.patient_id, origin
    FROM reached JOIN links a USING (patient_id) JOIN links b USING (monitor_id) WHERE b.patient_id > origin
), members AS (
    SELECT patient_id, min(origin) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT patient_id) AS group_patients, count(DISTINCT monitor_id) AS group_monitors
    FROM members JOIN links USING (patient_id) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
