WITH RECURSIVE touching AS (
    SELECT a.circle_id AS one, b.circle_id AS other
    FROM circles a JOIN circles b USING (kind)
    WHERE kind = 'geofence' AND 2 * 6371 * asin(least(1, list_distance(a.centre, b.centre) / 2)) <= a.radius + b.radius
),
reached AS (
    SELECT one AS geofence_id, other AS member FROM touching
    UNION
    SELECT geofence_id, other FROM reached JOIN touching ON member = one
)
SELECT geofence_id, min(member) AS zone_id, count(*) AS zone_size FROM reached GROUP BY ALL
