SELECT circle_id AS poi_id, * EXCLUDE (kind, circle_id) FROM visits WHERE kind = 'poi'
