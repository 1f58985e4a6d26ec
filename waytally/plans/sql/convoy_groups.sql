WITH RECURSIVE companions AS (
    SELECT vehicle_a, vehicle_b FROM meetings GROUP BY ALL HAVING count(*) >= 5
),
links AS (
    SELECT vehicle_a AS one, vehicle_b AS other FROM companions UNION SELECT vehicle_b, vehicle_a FROM companions
),
reached AS (
    SELECT one AS vehicleid, one AS member FROM links
    UNION
    SELECT vehicleid, other FROM reached JOIN links ON member = one
)
SELECT vehicleid, min(member) AS convoy_id, count(*) AS convoy_size FROM reached GROUP BY ALL
