SELECT message_id, previous_message_id, vehicleid, leg_km AS distance, gap_ms
FROM tracks WHERE leg_km > 1 AND leg_km > 250 * gap_ms / 3600000
