SELECT poi_id, message_id, vehicleid, arrived_at, distance
FROM poi_matches m JOIN pois p USING (poi_id)
WHERE (p.routeid IS NULL OR m.routeid = p.routeid) AND (p.vehicletype IS NULL OR contains(m.vehicletype, p.vehicletype))
