SELECT routeid, vehicletype, count(*) AS messages, count(*) FILTER (is_admitted) AS admitted,
    min(arrived_at) AS first_arrival
FROM (
    SELECT *, coalesce(arrived_at > lag(arrived_at) OVER history + INTERVAL 1 HOUR, true) AS is_admitted
    FROM readings LEFT JOIN committed USING (topic_partition)
    WHERE is_countable AND (next_offset IS NULL OR topic_offset >= next_offset)
    WINDOW history AS (PARTITION BY vehicleid ORDER BY arrived_at, message_id)
)
GROUP BY ALL
