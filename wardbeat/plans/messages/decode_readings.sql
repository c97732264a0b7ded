-- uses: topic_readings
SELECT * EXCLUDE (broker_ts, arrival_ms, start_ms, minute_ms) FROM topic_readings
