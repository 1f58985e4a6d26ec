SELECT arrived_at::DATE AS traffic_date, cells_per_degree, floor(lat * cells_per_degree)::INTEGER AS cell_y,
    floor(lng * cells_per_degree)::INTEGER AS cell_x, count(*) AS messages, count(DISTINCT vehicleid) AS vehicles
FROM readings, (VALUES (8), (32), (128)) AS levels(cells_per_degree)
WHERE vehicleid IS NOT NULL AND has_fix GROUP BY ALL
