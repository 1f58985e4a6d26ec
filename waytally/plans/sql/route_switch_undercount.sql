SELECT routeid, count(*) FILTER (began_here) AS counted, count(*) FILTER (NOT began_here) AS missed,
    missed / (counted + missed) AS missed_share
FROM (SELECT vehicleid, session_no, routeid, bool_or(is_admitted) AS began_here FROM in_sessions GROUP BY ALL)
GROUP BY routeid
