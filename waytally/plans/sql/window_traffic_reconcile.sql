WITH recomputed AS (
    SELECT routeid, vehicletype, date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS "timestamp",
        count(*) AS recomputed_count
    FROM admissions GROUP BY ALL
)
SELECT routeid, vehicletype, "timestamp", totalcount AS stored_count, recomputed_count,
    CASE
        WHEN stored_count IS NULL THEN 'missing'
        WHEN recomputed_count IS NULL THEN 'extra'
        WHEN stored_count = recomputed_count THEN 'equal'
        ELSE 'different'
    END AS status
FROM stored_windows FULL JOIN recomputed USING (routeid, vehicletype, "timestamp")
WHERE "timestamp" BETWEEN (SELECT min("timestamp") FROM recomputed) AND (SELECT max("timestamp") FROM stored_windows)
