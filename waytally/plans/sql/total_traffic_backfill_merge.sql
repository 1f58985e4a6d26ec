SELECT routeid, vehicletype, totalcount, "timestamp", recorddate, origin
FROM (
    SELECT *, 'backfill' AS origin FROM running_totals WHERE series = 'device'
    UNION ALL BY NAME
    SELECT *, written_at AS "timestamp", 'stored' AS origin FROM total_log
)
QUALIFY row_number() OVER (
    PARTITION BY routeid, vehicletype, recorddate ORDER BY "timestamp" DESC, origin, write_id DESC
) = 1
