SELECT date_trunc('minute', arrived_at) + to_minutes(ahead) AS at_time, count(DISTINCT vehicleid) AS vehicles
FROM messages, generate_series(0, 60) AS minutes(ahead)
WHERE vehicleid IS NOT NULL AND at_time BETWEEN arrived_at AND arrived_at + INTERVAL 1 HOUR
GROUP BY ALL
