-- Each consumer group's last commit per partition, and how often it went back.
SELECT consumer_group, topic, partition_id,
       last(next_offset ORDER BY committed_ts, next_offset) AS committed_offset,
       count(*) FILTER (next_offset < previous) AS rewinds
FROM (
    SELECT *, lag(next_offset) OVER (
        PARTITION BY consumer_group, topic, partition_id ORDER BY committed_ts, next_offset) AS previous
    FROM consumer_commits
)
GROUP BY ALL
