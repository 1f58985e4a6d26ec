SELECT vehicleid, distance, vehicletype, written_at::TIMESTAMP AS "timestamp", lat, lng,
    written_at + INTERVAL 120 SECOND > max(written_at) OVER () AS live,
    count(*) OVER (PARTITION BY vehicleid) - live::BIGINT AS purged
FROM (SELECT DISTINCT * FROM poi_traffic_log)
QUALIFY row_number() OVER (PARTITION BY vehicleid ORDER BY written_at DESC, write_id DESC) = 1
