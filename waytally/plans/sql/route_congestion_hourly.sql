WITH moving AS (
    SELECT * FROM readings
    WHERE vehicleid IS NOT NULL AND routeid IS NOT NULL AND has_clock AND speed > 0 AND speed <= 250
),
free_flow AS (
    SELECT routeid, list(speed ORDER BY speed)[ceil(0.85 * count(*))::BIGINT] AS free_speed FROM moving GROUP BY routeid
),
by_vehicle AS (
    SELECT routeid, date_trunc('hour', event_time) AS hour_start, vehicleid, avg(speed) AS speed
    FROM moving GROUP BY ALL
)
SELECT routeid, hour_start, count(*) AS vehicles, avg(speed) AS mean_speed, free_speed,
    mean_speed / free_speed AS speed_ratio
FROM by_vehicle JOIN free_flow USING (routeid) GROUP BY routeid, hour_start, free_speed
