SELECT circle_id AS geofence_id, * EXCLUDE (kind, circle_id) FROM visits WHERE kind = 'geofence'
