WITH vehicles AS (
    SELECT vehicleid, arg_max(place, (arrived_at, message_id)) AS place
    FROM readings WHERE vehicleid IS NOT NULL AND has_fix GROUP BY ALL
),
in_reach AS (
    SELECT *, 2 * 6371 * asin(least(1, list_distance(place, centre) / 2)) AS distance
    FROM vehicles, circles WHERE kind = 'geofence' AND distance <= 30
)
SELECT vehicleid, row_number() OVER (PARTITION BY vehicleid ORDER BY distance, circle_id)::INTEGER AS rank,
    circle_id AS geofence_id, distance, distance <= radius AS inside
FROM in_reach QUALIFY rank <= 3
