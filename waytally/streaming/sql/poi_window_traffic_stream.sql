SELECT poi_id, vehicletype, date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS window_end,
    count(*) AS messages, count(DISTINCT vehicleid) AS vehicles
FROM poi_matches WHERE vehicleid IS NOT NULL GROUP BY ALL
