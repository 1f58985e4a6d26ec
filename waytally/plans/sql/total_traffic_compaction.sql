SELECT routeid, vehicletype, arg_max(totalcount, (written_at, write_id)) AS totalcount,
    max(written_at) AS "timestamp", recorddate, count(*) - 1 AS superseded
FROM total_log GROUP BY ALL
