SELECT vehicleid, km_to_point AS distance, vehicletype,
    time_bucket(INTERVAL 5 SECOND, event_time) + INTERVAL 5 SECOND AS "timestamp", lat, lng,
    strftime("timestamp", '%Y-%m-%d') AS recorddate
FROM readings WHERE vehicleid IS NOT NULL AND has_clock AND km_to_point <= 30
QUALIFY row_number() OVER (PARTITION BY vehicleid, "timestamp" ORDER BY ts_ms DESC, message_id DESC) = 1
