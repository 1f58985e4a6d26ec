SELECT routeid, vehicletype, count(*) AS totalcount, "timestamp", strftime("timestamp", '%Y-%m-%d') AS recorddate
FROM (SELECT *, date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS "timestamp" FROM admissions)
GROUP BY ALL
