SELECT vehicleid, event_time::DATE AS travel_date, count(*) AS legs, sum(leg_km) AS distance_km,
    sum(gap_ms)::BIGINT AS duration_ms
FROM tracks WHERE gap_ms > 0 AND gap_ms <= 3600000 AND leg_km / (gap_ms / 3600000) <= 250 GROUP BY ALL
