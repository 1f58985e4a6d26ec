SELECT routeid, vehicletype, totalcount, "timestamp", recorddate FROM running_totals WHERE series = 'arrival'
