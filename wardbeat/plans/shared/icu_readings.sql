-- uses: topic_readings
SELECT * FROM topic_readings WHERE topic = 'ICU_room'
