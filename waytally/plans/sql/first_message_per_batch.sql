SELECT vehicleid, batch_end, message_id, routeid, vehicletype,
    count(*) OVER (PARTITION BY vehicleid, batch_end) AS messages,
    coalesce(arrived_at <= lag(arrived_at) OVER history + INTERVAL 1 HOUR, false) AS seen
FROM readings WHERE vehicleid IS NOT NULL
WINDOW history AS (PARTITION BY vehicleid ORDER BY arrived_at, message_id)
QUALIFY batch_end IS DISTINCT FROM lag(batch_end) OVER history
