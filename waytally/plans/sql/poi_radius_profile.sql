SELECT radius_km::INTEGER AS radius_km, count(message_id) AS messages, count(DISTINCT vehicleid) AS vehicles
FROM generate_series(5, 100, 5) AS radii(radius_km) LEFT JOIN readings ON km_to_point <= radius_km
GROUP BY ALL
