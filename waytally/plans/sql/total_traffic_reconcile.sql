WITH stored AS (
    SELECT routeid, vehicletype, time_bucket(INTERVAL 5 SECOND, written_at::TIMESTAMP) AS "timestamp",
        arg_max(totalcount, (written_at, write_id)) AS stored_count
    FROM total_traffic_run_log GROUP BY ALL
),
compared AS (
    SELECT routeid, vehicletype, "timestamp", stored_count, totalcount AS recomputed_count
    FROM stored FULL JOIN (FROM running_totals WHERE series = 'arrival') USING (routeid, vehicletype, "timestamp")
)
SELECT *,
    CASE
        WHEN NOT EXISTS (FROM stored s WHERE s."timestamp" >= c."timestamp") THEN 'pending'
        WHEN stored_count IS NULL THEN 'missing'
        WHEN recomputed_count IS NULL THEN 'extra'
        WHEN stored_count = recomputed_count THEN 'equal'
        WHEN stored_count - recomputed_count = (
            SELECT arg_max(e.stored_count - e.recomputed_count, e."timestamp") FROM compared e
            WHERE e.routeid = c.routeid AND e.vehicletype = c.vehicletype AND e."timestamp" < c."timestamp"
        ) THEN 'inherited'
        ELSE 'different'
    END AS status
FROM compared c
