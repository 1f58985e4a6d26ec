SELECT routeid, vehicletype, window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS totalcount
FROM (
    SELECT *, time_bucket(INTERVAL 10 SECOND, arrived_at) - to_seconds(back) AS window_start
    FROM admissions, (VALUES (0), (10), (20)) AS slides(back)
)
GROUP BY ALL
