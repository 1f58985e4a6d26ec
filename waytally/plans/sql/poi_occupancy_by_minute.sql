SELECT at_time, count(*) AS vehicles, min(km_to_point) AS min_distance, avg(km_to_point) AS mean_distance
FROM (
    SELECT *, date_trunc('minute', batch_end) + to_minutes(ahead) AS at_time
    FROM readings, generate_series(0, 2) AS minutes(ahead)
    WHERE vehicleid IS NOT NULL AND km_to_point <= 30
        AND at_time >= batch_end AND at_time < batch_end + INTERVAL 120 SECOND
    QUALIFY row_number() OVER (PARTITION BY at_time, vehicleid ORDER BY arrived_at DESC, message_id DESC) = 1
)
GROUP BY ALL
