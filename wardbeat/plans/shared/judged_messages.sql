-- Every room message as a reading, or with the reason why it is none.
-- uses: opened_messages
WITH members AS (
    SELECT topic, partition_id, msg_offset, broker_ts, arrival_ms, msg_value, unreadable, payload,
           ['monitor_id', 'patient_id', 'room', 'created', 'ecg_signal', 'lead', 'sampling_rate'] AS names,
           [json_extract_string(MEMBER(payload, name), '$') FOR name IN names] AS texts,
           json_type(MEMBER(payload, 'ecg_signal')) AS signal_kind,
           json_type(MEMBER(payload, 'sampling_rate')) AS rate_kind
    FROM opened_messages
), typed AS (
    SELECT *, texts[1] AS monitor_id, texts[2] AS patient_id, texts[3] AS room, texts[4] AS created, texts[6] AS lead,
           TRY_CAST(CASE WHEN signal_kind = 'BOOLEAN' THEN CAST(texts[5] = 'true' AS DOUBLE)
                         WHEN regexp_full_match(texts[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         THEN TRY_CAST(texts[5] AS DOUBLE) END AS FLOAT) AS ecg_signal,
           TRY_CAST(CASE WHEN rate_kind = 'BOOLEAN' THEN CAST(texts[7] = 'true' AS DOUBLE)
                         WHEN rate_kind = 'DOUBLE' OR regexp_full_match(texts[7], '[+-]?\d+')
                         THEN trunc(TRY_CAST(texts[7] AS DOUBLE)) END AS INTEGER) AS sampling_rate,
           TIME_MS(texts[4]) AS event_ms,
           names[list_position([text IS NULL FOR text IN texts], true)] AS first_absent
    FROM members
)
SELECT *, CASE WHEN unreadable IS NOT NULL THEN unreadable
               WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
               WHEN first_absent IS NOT NULL THEN 'missing_field'
               WHEN ecg_signal IS NULL OR NOT isfinite(ecg_signal) THEN 'bad_signal'
               WHEN sampling_rate IS NULL THEN 'bad_rate'
               WHEN event_ms IS NULL THEN 'bad_time' END AS reason
FROM typed
