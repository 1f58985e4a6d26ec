SELECT message_id, vehicleid, ts_ms, arrived_at
FROM messages WHERE vehicleid IS NOT NULL
WINDOW copies AS (
    PARTITION BY vehicleid, vehicletype, routeid, longitude, latitude, ts_ms, speed, fuellevel
    ORDER BY arrived_at, message_id
)
QUALIFY coalesce(arrived_at > lag(arrived_at) OVER copies + INTERVAL 1 HOUR, true)
