SELECT poi_id, hour_start,
    row_number() OVER (PARTITION BY poi_id, hour_start ORDER BY distance, vehicleid)::INTEGER AS rank,
    vehicleid, distance
FROM (
    SELECT poi_id, date_trunc('hour', arrived_at) AS hour_start, vehicleid, min(distance) AS distance
    FROM poi_matches WHERE vehicleid IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 3
