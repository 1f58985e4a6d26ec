WITH gaps AS (
    SELECT arrived_at - lag(arrived_at) OVER (PARTITION BY vehicleid ORDER BY arrived_at) AS gap FROM countable
),
profile AS (
    SELECT idle_minutes, (SELECT count(*) FROM gaps WHERE gap > to_minutes(idle_minutes)) AS readmissions
    FROM unnest([5, 10, 15, 30, 45, 60, 90, 120, 240, 480]) AS timeouts(idle_minutes)
)
SELECT idle_minutes, readmissions + (SELECT count(DISTINCT vehicleid) FROM countable) AS admissions, readmissions
FROM profile
