SELECT vehicleid, message_id, ts_ms, routeid, lat, lng, speed, fuellevel
FROM tracks QUALIFY step_no = max(step_no) OVER (PARTITION BY vehicleid)
