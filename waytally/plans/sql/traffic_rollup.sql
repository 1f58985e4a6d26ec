SELECT arrived_at::DATE AS traffic_date, routeid, vehicletype, count(*) AS totalcount,
    count(DISTINCT vehicleid) AS vehicles
FROM admissions GROUP BY CUBE (traffic_date, routeid, vehicletype) HAVING count(*) > 0
