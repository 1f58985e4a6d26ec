SELECT message_id, vehicleid, routeid, vehicletype, arrived_at,
    row_number() OVER (PARTITION BY vehicleid ORDER BY arrived_at) > 1 AS readmitted
FROM admissions
