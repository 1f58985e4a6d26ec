WITH by_type AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start, routeid, vehicletype, count(*) AS admitted
    FROM admissions GROUP BY ALL
),
by_route AS (
    SELECT hour_start, routeid, sum(admitted)::BIGINT AS totalcount,
        first(vehicletype ORDER BY admitted DESC, vehicletype) AS top_vehicletype
    FROM by_type GROUP BY ALL
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY totalcount DESC, routeid)::INTEGER AS rank,
    routeid, totalcount, totalcount / sum(totalcount) OVER (PARTITION BY hour_start) AS share, top_vehicletype
FROM by_route QUALIFY rank <= 5
