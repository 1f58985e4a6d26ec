SELECT routeid, vehicletype, totalcount, "timestamp", recorddate
FROM running_totals WHERE series = 'arrival'
QUALIFY row_number() OVER (PARTITION BY routeid, vehicletype, recorddate ORDER BY "timestamp" DESC) = 1
