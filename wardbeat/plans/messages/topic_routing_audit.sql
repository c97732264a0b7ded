-- uses: topic_readings
SELECT topic, room, room || '_room' AS expected_topic, topic <> room || '_room' AS misrouted, topic = 'ICU_room' AS watched,
       count(*) AS readings, count(DISTINCT patient_id) AS patients,
       count(*) FILTER (abs(ecg_signal) > 2) AS spike_readings
FROM topic_readings
GROUP BY topic, room
