WITH offsets AS (
    SELECT topic_partition, topic_offset, count(*) AS deliveries,
        coalesce(topic_offset - lag(topic_offset) OVER in_order - 1, 0) AS skipped
    FROM sensor_messages GROUP BY topic_partition, topic_offset
    WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset)
)
SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset, count(*) AS records,
    sum(deliveries - 1)::BIGINT AS redelivered, sum(skipped)::BIGINT AS lost, count(*) FILTER (skipped > 0) AS gaps,
    next_offset, count(*) FILTER (next_offset IS NULL OR topic_offset >= next_offset) AS backlog
FROM offsets LEFT JOIN committed USING (topic_partition) GROUP BY topic_partition, next_offset
