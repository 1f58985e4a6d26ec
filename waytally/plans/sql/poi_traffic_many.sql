SELECT poi_id, message_id, vehicleid, vehicletype, distance FROM poi_matches
