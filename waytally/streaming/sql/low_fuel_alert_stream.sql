SELECT message_id, vehicleid, routeid, arrived_at, fuellevel
FROM (
    SELECT *, count(*) FILTER (fuellevel >= 20) OVER (PARTITION BY vehicleid ORDER BY arrived_at, message_id) AS fills
    FROM messages WHERE vehicleid IS NOT NULL AND fuellevel BETWEEN 0 AND 100
)
WHERE fuellevel < 10
QUALIFY row_number() OVER (PARTITION BY vehicleid, fills ORDER BY arrived_at, message_id) = 1
