-- With unit vectors: the chord of a leg, made perpendicular to its start, is the direction in which it sets out.
WITH legs AS (
    SELECT a.message_id, b.message_id AS next_message_id, a.vehicleid, b.gap_ms, b.leg_km,
        a.place AS departure, b.place AS arrival,
        [b.place[i] - a.place[i] + a.place[i] * pow(list_distance(a.place, b.place), 2) / 2 FOR i IN [1, 2, 3]] AS heading
    FROM tracks a JOIN tracks b ON a.message_id = b.previous_message_id
    WHERE b.gap_ms BETWEEN 1 AND 300000 AND b.leg_km > 0 AND b.leg_km <= 250 * b.gap_ms / 3600000
),
approaches AS (
    SELECT *, sqrt(list_dot_product(heading, heading)) AS norm,
        atan2(list_dot_product([centre[i] - departure[i] FOR i IN [1, 2, 3]], heading) / norm,
            list_dot_product(centre, departure)) AS angle
    FROM legs, circles
    WHERE kind = 'geofence'
        AND 2 * 6371 * asin(least(1, list_distance(departure, centre) / 2)) BETWEEN nextafter(radius, 1e9) AND radius + leg_km
        AND 2 * 6371 * asin(least(1, list_distance(arrival, centre) / 2)) > radius
)
SELECT circle_id AS geofence_id, message_id, next_message_id, vehicleid,
    angle * 6371 / leg_km * gap_ms / 1000 AS seconds_after
FROM approaches
WHERE angle > 0 AND angle * 6371 < leg_km AND radius >= 2 * 6371 * asin(
    list_distance(centre, [departure[i] * cos(angle) + heading[i] / norm * sin(angle) FOR i IN [1, 2, 3]]) / 2
)
