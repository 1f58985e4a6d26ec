SELECT message_id, vehicleid, km_to_point AS distance, vehicletype, batch_end AS "timestamp", lat, lng
FROM readings WHERE km_to_point <= 30 AND routeid = 'Route-1' AND contains(vehicletype, 'Bus')
