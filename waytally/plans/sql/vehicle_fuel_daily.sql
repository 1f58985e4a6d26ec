SELECT vehicleid, event_time::DATE AS travel_date, count(*) AS readings, sum(greatest(-change, 0)) AS fuel_used,
    count(*) FILTER (change > 10) AS refuels, min(fuellevel) AS min_fuellevel
FROM (
    SELECT *, fuellevel - lag(fuellevel) OVER (PARTITION BY vehicleid ORDER BY ts_ms, message_id) AS change
    FROM readings WHERE vehicleid IS NOT NULL AND has_clock AND fuellevel BETWEEN 0 AND 100
)
GROUP BY ALL
