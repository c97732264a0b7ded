WITH timed AS (
    SELECT *, TIME_MS(created) AS event_ms FROM gateway_readings
), visible AS (
    SELECT *, unnest(['recovered', 'repeated']) AS stage FROM timed
    UNION ALL
    SELECT *, unnest(['first', 'crashed']) FROM timed WHERE event_ms < epoch_ms(TIMESTAMP '2024-03-04 12:00:00')
)
SELECT stage, UTC_DAY(event_ms) AS day, count(*) AS readings, count(DISTINCT reading_id) AS distinct_ids,
       coalesce(sum(ecg_signal) FILTER (isfinite(ecg_signal)), 0) AS signal_sum
FROM visible
GROUP BY ALL
