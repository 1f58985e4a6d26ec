SELECT message_id AS last_message_id, vehicleid, routeid, arrived_at + INTERVAL 1 HOUR AS expired_at
FROM messages WHERE vehicleid IS NOT NULL
QUALIFY coalesce(lead(arrived_at) OVER (PARTITION BY vehicleid ORDER BY arrived_at, message_id) > expired_at, true)
    AND expired_at < (SELECT max(arrived_at) FROM messages)
