WITH kept AS (
    SELECT * FROM total_log QUALIFY write_id = max(write_id) OVER (PARTITION BY routeid, vehicletype, written_at)
),
compared AS (
    SELECT *, totalcount - lag(totalcount) OVER history AS rise,
        coalesce(written_at <= lag(written_at) OVER history + INTERVAL 1 HOUR AND rise > 0, false) AS continues
    FROM kept WINDOW history AS (PARTITION BY routeid, vehicletype ORDER BY written_at)
)
SELECT routeid, vehicletype, recorddate, sum(if(continues, rise, totalcount))::BIGINT AS volume,
    count(*) FILTER (NOT continues) AS runs_started
FROM compared GROUP BY ALL
