SELECT routeid, date_trunc('hour', arrived_at) AS hour_start, count(*) AS totalcount,
    count(*) FILTER (admission_no > 1) AS readmitted
FROM (SELECT *, row_number() OVER (PARTITION BY vehicleid ORDER BY arrived_at) AS admission_no FROM admissions)
GROUP BY ALL
