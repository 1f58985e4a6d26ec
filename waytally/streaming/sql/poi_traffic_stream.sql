SELECT message_id, vehicleid, km_to_point AS distance, vehicletype, batch_end AS "timestamp", lat, lng,
    batch_end + INTERVAL 120 SECOND AS expires_at
FROM readings WHERE km_to_point <= 30
