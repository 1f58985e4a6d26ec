WITH calendar AS (
    SELECT circle_id AS geofence_id, traffic_date
    FROM circles,
        (SELECT DISTINCT arrived_at::DATE AS traffic_date FROM readings WHERE vehicleid IS NOT NULL AND has_fix)
    WHERE kind = 'geofence'
)
SELECT geofence_id, traffic_date, count(message_id) AS messages, count(DISTINCT vehicleid) AS vehicles,
    max(arrived_at) AS last_arrival
FROM calendar LEFT JOIN (
    SELECT *, arrived_at::DATE AS traffic_date FROM geofence_matches WHERE vehicleid IS NOT NULL
) USING (geofence_id, traffic_date)
GROUP BY ALL
