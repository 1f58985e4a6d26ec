SELECT message_id, vehicleid, if(km_to_point <= 30, 'enter', 'exit') AS event, arrived_at, km_to_point AS distance
FROM readings WHERE vehicleid IS NOT NULL AND km_to_point IS NOT NULL
WINDOW history AS (PARTITION BY vehicleid ORDER BY arrived_at, message_id)
QUALIFY (km_to_point <= 30) <> coalesce(
    lag(km_to_point) OVER history <= 30 AND arrived_at <= lag(arrived_at) OVER history + INTERVAL 1 HOUR, false
)
