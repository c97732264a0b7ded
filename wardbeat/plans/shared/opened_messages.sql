-- Every room message with its JSON parts, or the reason why it has none.
SELECT *,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN document IS NULL THEN 'not_json' END AS unreadable,
       MEMBER(block, 'fields') AS field_list,
       MEMBER(block, 'type') AS block_type
FROM (
    SELECT *, MEMBER(document, 'schema') AS block, MEMBER(document, 'payload') AS payload
    FROM (
        SELECT *, STRICT_JSON(text) AS document
        FROM (SELECT *, epoch_us(broker_ts) // 1000 AS arrival_ms, try(decode(msg_value)) AS text FROM ecg_messages)
    )
)
