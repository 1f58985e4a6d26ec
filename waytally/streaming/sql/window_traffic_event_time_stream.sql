SELECT routeid, vehicletype, count(*) AS totalcount, "timestamp", strftime("timestamp", '%Y-%m-%d') AS recorddate
FROM (
    SELECT *, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS "timestamp"
    FROM readings
    WHERE is_countable AND event_time BETWEEN arrived_at - INTERVAL 600 SECOND AND arrived_at + INTERVAL 60 SECOND
    QUALIFY coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY vehicleid ORDER BY ts_ms, message_id) > 3600000, true)
)
GROUP BY ALL
