SELECT routeid, vehicletype, "timestamp", totalcount, carried
FROM running_totals WHERE series = 'warm' AND NOT is_opening
