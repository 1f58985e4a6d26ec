SELECT geofence_id, message_id, vehicleid, distance FROM geofence_matches
