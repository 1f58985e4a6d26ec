SELECT message_id, vehicleid, routeid, vehicletype, event_time, strftime(event_time, '%Y-%m-%d') AS recorddate
FROM device_admissions
