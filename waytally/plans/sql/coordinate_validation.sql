SELECT message_id, lat, lng,
    CASE
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
        WHEN lat IS NULL OR lng IS NULL THEN 'unreadable'
        WHEN abs(lat) > 90 OR abs(lng) > 180 THEN 'out_of_range'
        WHEN lat = 0 AND lng = 0 THEN 'no_fix'
        ELSE 'ok'
    END AS status
FROM readings
