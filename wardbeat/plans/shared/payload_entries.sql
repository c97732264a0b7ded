-- Each key of each payload once, with the type of its last value.
-- uses: opened_messages
SELECT topic, partition_id, msg_offset, arrival_ms, name, json_type(MEMBER(payload, name)) AS kind
FROM (SELECT *, unnest(list_distinct(json_keys(payload))) AS name FROM opened_messages)
