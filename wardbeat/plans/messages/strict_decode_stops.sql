-- uses: judged_messages
SELECT topic, partition_id, stop_offset, any_value(reason) FILTER (msg_offset = stop_offset) AS reason,
       count(*) FILTER (stop_offset IS NULL OR msg_offset < stop_offset) AS delivered,
       count(*) FILTER (msg_offset > stop_offset AND reason IS NULL) AS blocked,
       count(reason) FILTER (msg_offset > stop_offset) AS later_failures
FROM (
    SELECT *, min(msg_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY topic, partition_id) AS stop_offset
    FROM judged_messages
)
GROUP BY topic, partition_id, stop_offset
