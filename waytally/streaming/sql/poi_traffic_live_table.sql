SELECT vehicleid, km_to_point AS distance, vehicletype, batch_end AS "timestamp", lat, lng
FROM readings WHERE vehicleid IS NOT NULL AND km_to_point <= 30
QUALIFY row_number() OVER (PARTITION BY vehicleid ORDER BY arrived_at DESC, message_id DESC) = 1
    AND batch_end + INTERVAL 120 SECOND > (SELECT max(batch_end) FROM readings)
